"""Side tables that jobs write are complete and readable."""

import pytest

from patronage.plans.compact_reports import adapt_retail_receipts, retail_quarantine_path
from patronage.plans.model_jobs import standard_summary
from patronage.plans.quality import load_customer_tables
from patronage.sources.tables import SCHEMAS


def test_unreadable_receipts_are_quarantined(spark, tmp_path):
    # Made-up receipts; the second and third have no readable date.
    rows = [(i, 1, day, "Books", 2.0, 1, "Card", 2.0)
            for i, day in enumerate(["2024-02-29", "2023-02-29", "N/A", "2024-01-05 10:00:00"])]
    raw = spark.createDataFrame(rows, SCHEMAS["retail_receipts"])
    raw.write.parquet(f"{tmp_path}/retail_receipts.parquet")
    good = adapt_retail_receipts(spark, str(tmp_path))
    bad = spark.read.parquet(retail_quarantine_path(spark, str(tmp_path)))
    assert sorted(r.transaction_id for r in good.collect()) == [0, 3]
    assert sorted(map(tuple, bad.collect())) == rows[1:3]


def test_summary_of_value_predictions(spark):
    rows = [(1, 10.0, 8.0, 2.0, 20.0), (2, 0.0, 1.0, -1.0, None)]
    result = spark.createDataFrame(rows, "customer_id long, actual_ltv double, predicted_ltv double, "
                                         "prediction_error double, prediction_error_pct double")
    got = standard_summary(result, "forest", {"r2": 0.5, "rmse": 1.0, "mae": 1.5}).first()
    assert (got.customers, got.mean_abs_error, got.mean_abs_error_pct) == (2, 1.5, 20.0)
    assert got.avg_accuracy == pytest.approx(0.8)


def test_an_empty_purchase_log_loads(spark, tmp_path):
    for table in ("shoppers", "purchase_log"):
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    got = load_customer_tables(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert len(got) == 7 and {r.row_count for r in got} == {0}

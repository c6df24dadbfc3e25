"""Clusters, values and summaries of the shops; cross-validation without refits."""

import random

import pytest
from patronage.plans import model_jobs, shop_jobs


def test_shops_without_demographics(spark, sf0001, monkeypatch):
    # Boosting takes minutes, and its own tests cover it.
    monkeypatch.setattr(model_jobs, "COMPACT_CANDIDATES", model_jobs.COMPACT_CANDIDATES[:2])
    clusters = shop_jobs.cluster_invoice_marketplace_job(spark, sf0001).collect()
    values = {(r.dataset, r.customer_id): r for r in shop_jobs.ltv_invoice_marketplace_job(spark, sf0001).collect()}
    assert {(r.dataset, r.customer_id) for r in clusters} == set(values) and len(values) == len(clusters)
    for name in shop_jobs.WITHOUT_DEMOGRAPHICS:
        own = [r for r in clusters if r.dataset == name]
        ids = {r.cluster for r in own}
        assert ids == set(range(len(ids))) and 2 <= len(ids) <= 10
        of = {}
        for r in own:  # equal customers share a cluster
            assert of.setdefault((r.recency, r.frequency, r.monetary), r.cluster) == r.cluster
            value = values[name, r.customer_id].actual_ltv
            assert value == 0 if r.monetary == 0 else 0.8 <= value / (14.4 * r.monetary) < 1.2
        row = shop_jobs.shop_summary(spark, sf0001, name).first()
        assert (row.total_customers, row.clusters) == (len(own), len(ids))
        assert row.avg_ltv * row.total_customers == pytest.approx(row.total_predicted_ltv)
        names = spark.read.parquet(f"{shop_jobs.shop_dir(spark, sf0001, name)}/feature_importance")
        assert {r.feature for r in names.collect()} == {"recency", "frequency", "monetary", "rfm_score", "cluster"}


def test_unknown_shops_fail_first(spark, sf0001):
    with pytest.raises(ValueError, match="unknown dataset 'kiosk'"):
        shop_jobs.value_profile_all_shops_job(spark, sf0001, ("online_retail", "kiosk"))

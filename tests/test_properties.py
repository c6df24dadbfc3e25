"""Laws of the queries whose output is not fixed: approximations, seeded
samples and splits, least-squares fits, clustering and value models."""

import numpy as np
import pytest

from patronage.plans import model_jobs, purchase_reports, value_reports
from tests.oracle import duckdb_result

CURRENT = """SELECT * FROM purchase_log
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1"""


def test_approx_monthly_customers_within_five_percent(spark, sf001):
    got = {r.month: (r.approx_customers, r.transactions)
           for r in purchase_reports.approx_monthly_customers(spark, sf001).collect()}
    exact = duckdb_result(f"""WITH p AS ({CURRENT})
        SELECT strftime(transaction_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS c, count(*) AS n
        FROM p GROUP BY 1""", sf001)
    assert set(got) == set(exact.month)
    for _, row in exact.iterrows():
        approx, n = got[row.month]
        assert n == row.n
        assert abs(approx - row.c) <= 0.05 * row.c


def test_train_test_split_sizes(spark, sf001):
    rows = value_reports.train_test_split(spark, sf001).collect()
    n = len(rows)
    assert sum(r.is_test for r in rows) == -(-n // 5)
    assert all((r.fold is None) == r.is_test for r in rows)
    sizes = np.bincount([r.fold for r in rows if not r.is_test])
    assert sizes.max() - sizes.min() <= 1


def test_ridge_fit_keeps_the_mean(spark, sf001):
    rows = value_reports.ridge_ltv_fit(spark, sf001).toPandas()
    assert rows.fitted_ltv.mean() == pytest.approx(rows.actual_ltv.mean(), rel=1e-9)


def test_linear_fit_residuals_are_orthogonal(spark, sf001):
    x, cols = value_reports.model_rows(spark, sf001)
    fit = value_reports.linear_ltv_fit(spark, sf001).select("customer_id", "fitted_ltv")
    pdf = x.join(fit, "customer_id").toPandas()
    resid = (pdf.actual_ltv - pdf.fitted_ltv).to_numpy()
    assert abs(resid.sum()) <= 1e-6 * np.abs(pdf.actual_ltv).sum()
    for c in cols:
        v = pdf[c].astype(float).to_numpy()
        v = v - v.mean()
        scale = np.linalg.norm(v) * np.linalg.norm(resid)
        if scale > 0:
            assert abs(v @ resid) <= 1e-6 * scale


def test_dataset_profile_matches_direct_counts(spark, sf001):
    row = purchase_reports.dataset_profile(spark, sf001).first()
    exact = duckdb_result(f"""WITH p AS ({CURRENT}),
        s AS (SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1)
        SELECT (SELECT count(*) FROM s) AS customers, (SELECT count(*) FROM p) AS transactions,
               (SELECT arg_max(product_category, n) FROM (
                   SELECT product_category, count(*) * 1000000 - rank() OVER (ORDER BY product_category) AS n
                   FROM p WHERE product_category IS NOT NULL GROUP BY product_category)) AS top""", sf001)
    assert row.customers == exact.customers[0] and row.transactions == exact.transactions[0]
    types = duckdb_result("""SELECT customer_type, count(*) AS n FROM (
        SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1) GROUP BY 1""", sf001)
    assert dict(row.customers_by_type) == dict(zip(types.customer_type, types.n))
    top = duckdb_result(f"""WITH p AS ({CURRENT}) SELECT product_category FROM p
        WHERE product_category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, product_category LIMIT 1""", sf001)
    assert row.top_category == top.product_category[0]


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def test_k_sweep_laws(spark, small):
    sweep = model_jobs.kmeans_k_sweep(spark, small).collect()
    assert [r.k for r in sweep] == list(range(2, 9))
    assert sum(r.chosen for r in sweep) == 1
    chosen = next(r for r in sweep if r.chosen)
    assert chosen.silhouette == max(r.silhouette for r in sweep)
    assert all(r.inertia >= 0 and -1 <= r.silhouette <= 1 for r in sweep)


def test_clusters_use_every_id(spark, small):
    clusters = model_jobs.cluster_standard_job(spark, small)
    ids = sorted(r[0] for r in clusters.select("cluster").distinct().collect())
    assert ids == list(range(len(ids))) and 2 <= len(ids) <= 8
    assert clusters.count() == value_reports.standard_scores(spark, small).count()


def test_forest_predictions_stay_in_training_range(spark, small):
    pred = model_jobs.forest_ltv_model(spark, small).toPandas()
    split = value_reports.train_test_split(spark, small).toPandas()
    train = pred.merge(split, on="customer_id").query("not is_test")
    lo, hi = train.actual_ltv.min(), train.actual_ltv.max()
    assert pred.predicted_ltv.between(lo - 1e-9, hi + 1e-9).all()


def test_comparison_laws_and_importances(spark, small):
    table = model_jobs.compare_ltv_models(spark, small).collect()
    assert [r.model for r in table] == ["linear", "ridge", "random_forest", "gradient_boosting"]
    assert sum(r.is_best for r in table) == 1
    for r in table:
        assert r.rmse >= r.mae >= 0 and r.r2 <= 1 and r.cv_r2_std >= 0
    best = max(table, key=lambda r: r.r2)
    assert best.is_best
    imp = model_jobs.feature_importance(spark, small).collect()
    assert len(imp) == len(model_jobs.STANDARD_LTV_FEATURES)
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1))
    if best.model in ("random_forest", "gradient_boosting"):
        assert sum(r.importance for r in imp) == pytest.approx(1.0)

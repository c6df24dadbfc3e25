"""Forecasts: no look-ahead, equal customers, one outcome; recommendations."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from patronage.plans import forecast_jobs
from patronage.plans.forecast_jobs import backtest_spend, churn_scores
from patronage.plans.recommendations import recommendations, similar_products
from patronage.session import dataset_tag, output_dir

END = dt.datetime(2024, 12, 31)


def made_up_purchases():
    """Made-up log: even customers buy on, odd ones stop early; 900 copies 2."""
    rng, rows = random.Random(3), []
    for c in range(400):
        last = 0 if c % 2 == 0 else rng.randrange(120, 500)
        for _ in range(rng.randrange(4, 14)):
            rows.append((c, END - dt.timedelta(days=rng.randrange(last, 720), hours=rng.randrange(24)), rng.randrange(5, 90)))
    rows += [(900, *r[1:]) for r in rows if r[0] == 2] + [(None, END, 7), (901, END, 5), (902, END - dt.timedelta(days=200), None)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, transaction_date timestamp_ntz, total_amount long").select(
        "customer_id", "transaction_date", F.col("total_amount").cast("decimal(18,2)").alias("total_amount"))


def test_later_purchases_change_no_forecast(spark):
    rows, cutoff = made_up_purchases(), END - dt.timedelta(days=180)
    found = {r.customer_id: r for r in backtest_spend(frame(spark, rows), END).collect()}
    changed = [(c, d, (a or 0) * 50 if d >= cutoff else a) for c, d, a in rows]
    again = {r.customer_id: r for r in backtest_spend(frame(spark, changed), END).collect()}
    assert set(found) == {c for c, d, _ in rows if c is not None and d < cutoff}
    for c, r in found.items():
        own = [(d, a or 0) for x, d, a in rows if x == c]
        assert r.actual_spend == sum(a for d, a in own if d >= cutoff)
        assert r.naive_spend == sum(a for d, a in own if cutoff - dt.timedelta(days=180) <= d < cutoff)
        assert r.predicted_spend is not None and r.predicted_spend == again[c].predicted_spend
    assert found[900].predicted_spend == found[2].predicted_spend
    new = frame(spark, [(1, END - dt.timedelta(days=200), 5), (1, END, 7)])  # nobody to learn from
    assert [tuple(r) for r in backtest_spend(new, END).collect()] == [(1, 7, 5, 5.0)]


def test_churn_probabilities(spark):
    rows = made_up_purchases()
    found = churn_scores(frame(spark, rows), END).collect()
    assert sum(r.is_test for r in found) == -(-len(found) // 5)
    assert all(0 <= r.churn_probability <= 1 for r in found)
    mean = lambda xs: sum(xs) / len(xs)
    test = [r for r in found if r.is_test]
    assert mean([r.churn_probability for r in test if r.churned]) > 0.2 + mean([r.churn_probability for r in test if not r.churned])
    stayed = {r.customer_id for r in found if not r.churned}
    one = churn_scores(frame(spark, [r for r in rows if r[0] in stayed]), END).collect()
    assert {r.churn_probability for r in one} == {0.0}


def test_jobs_write_their_quality(spark, sf0001):
    forecasts = forecast_jobs.ltv_backtest_job(spark, sf0001)
    out = output_dir(spark, dataset_tag(sf0001))
    figures = {r.forecast: r for r in spark.read.parquet(f"{out}/ltv_backtest/metrics").collect()}
    errors = [float(r.actual_spend) - r.predicted_spend for r in forecasts.collect()]
    assert abs(figures["model"].mae - sum(map(abs, errors)) / len(errors)) < 1e-6 and set(figures) == {"model", "naive"}
    scores = forecast_jobs.churn_prediction_job(spark, sf0001)
    assert spark.read.parquet(f"{out}/churn/quality").first().customers == scores.filter("is_test").count()


def test_large_baskets_are_paired_in_pieces(spark):
    rng = random.Random(5)
    bought = {(str(c), f"p{rng.randrange(40)}") for c in range(60) for _ in range(rng.randrange(12))} | {("all", f"p{i}") for i in range(39)}
    df = spark.createDataFrame(sorted(bought), "customer_id string, stock_code string")
    buyers = Counter(p for _, p in bought)
    baskets = {}
    for c, p in bought:
        baskets.setdefault(c, set()).add(p)
    both = Counter((a, b) for own in baskets.values() for a in own for b in own if a != b)
    for piece in (3, 500):
        got = {(r.stock_code, r.other): r.similarity for r in similar_products(df, piece).collect()}
        assert set(got) == set(both)
        assert all(abs(got[a, b] - n / (buyers[a] * buyers[b]) ** .5) < 1e-12 for (a, b), n in both.items())
    for r in recommendations(df, 3).collect():
        assert r.stock_code not in baskets[r.customer_id] and r.score > 0 and r["rank"] <= 3
    assert recommendations(df.limit(0)).count() == 0


def test_recommendations_do_not_depend_on_blocks(spark):
    """Scores are the summed similarities, however customers and products are divided."""
    rng = random.Random(6)
    bought = {(str(c), f"p{rng.randrange(30)}") for c in range(50) for _ in range(rng.randrange(9))}
    df = spark.createDataFrame(sorted(bought), "customer_id string, stock_code string")
    similar = {(r.stock_code, r.other): r.similarity for r in similar_products(df).collect()}
    expected = set()
    for customer in {c for c, _ in bought}:
        own = {p for c, p in bought if c == customer}
        scores = {j: round(sum(similar.get((i, j), 0) for i in own), 6) for j in {p for _, p in bought} - own}
        best = sorted((-s, j) for j, s in scores.items() if s > 0)[:4]
        expected |= {(customer, i, j, -s) for i, (s, j) in enumerate(best, 1)}
    for candidates, purchases in ((512, 10_000), (7, 20)):
        found = recommendations(df, 4, candidates, purchases)
        assert {tuple(r) for r in found.collect()} == expected

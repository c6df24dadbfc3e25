"""Edge cases and brute-force differentials for the operators, on small
rows built here."""

import datetime as dt
import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.functions.bands import age_band, income_band
from patronage.functions.dates import calendar_days, elapsed_days, parse_date_text
from patronage.functions.rounding import percent_half_even, percent_half_up, ratio_half_up
from patronage.functions.segments import rule_segment, total_segment
from patronage.operators.features import behaviour_features, impute_mean, standardize
from patronage.operators.heavy_hitters import misra_gries
from patronage.operators.ranking import add_ntile, exact_quantiles, positions, POS_START, POS_END
from patronage.operators.rfm import (RepeatedQuantileEdges, score_auto, score_equal_width,
                                     score_quantile)
from patronage.operators.targets import trailing_year_target
from patronage.plans.value_reports import silhouette_of_scores, split_rows
from patronage.sources.adapters import adapt_invoices


def _one_metric(spark, values, name="frequency"):
    rows = [(i + 1, 0, 0, 0) for i in range(len(values))]
    df = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary long")
    return df.withColumn(name, F.element_at(F.array(*[F.lit(v) for v in values]),
                                            F.col("customer_id").cast("int")))


def _scores(df, col):
    return [r[col] for r in df.orderBy("customer_id").collect()]


def test_calendar_and_elapsed_days_differ_across_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 0), dt.datetime(2024, 3, 2, 1, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(calendar_days("a", "b").alias("c"), elapsed_days("a", "b").alias("e")).first()
    assert (row.c, row.e) == (1, 0)


def test_ntile_splits_ties_by_id(spark):
    df = spark.createDataFrame([(i, 7) for i in range(1, 8)], "customer_id long, v int")
    out = add_ntile(df, [F.col("v").asc(), F.col("customer_id").asc()], "t")
    assert _scores(out, "t") == [1, 1, 2, 2, 3, 4, 5]


@pytest.mark.parametrize("n", [1, 4, 5, 6, 23, 101])
def test_ntile_matches_sql_ntile(spark, n):
    rnd = random.Random(n)
    rows = [(i, rnd.randint(0, 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id long, v int")
    got = add_ntile(df, [F.col("v").desc(), F.col("customer_id").asc()], "t")
    from pyspark.sql import Window
    want = df.withColumn("t", F.ntile(5).over(Window.orderBy(F.col("v").desc(), "customer_id")))
    assert _scores(got, "t") == _scores(want, "t")


def test_quantile_scores_leave_an_empty_bin(spark):
    df = _one_metric(spark, [1, 2, 2, 2, 3, 4, 5, 6, 7, 8])
    out = score_quantile(df, metrics=("frequency",))
    assert _scores(out, "f_score") == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]


def test_repeated_edges_raise_and_auto_falls_back(spark):
    values = [1, 1, 1, 1, 1, 1, 2, 2, 3, 6]
    df = _one_metric(spark, values)
    with pytest.raises(RepeatedQuantileEdges):
        score_quantile(df, metrics=("frequency",))
    out = score_auto(df, metrics=("frequency",))
    assert _scores(out, "f_score") == [1, 1, 1, 1, 1, 1, 1, 1, 2, 5]


def test_equal_width_and_constant_metric(spark):
    df = _one_metric(spark, [0, 2, 4, 10])
    assert _scores(score_equal_width(df, metrics=("frequency",)), "f_score") == [1, 1, 2, 5]
    const = _one_metric(spark, [4, 4, 4])
    assert _scores(score_equal_width(const, metrics=("frequency",)), "f_score") == [3, 3, 3]


def test_quantile_scores_match_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55]) * 10 + rnd.randint(0, 3)
              for _ in range(200)]
    df = _one_metric(spark, values)
    got = _scores(score_quantile(df, metrics=("frequency",)), "f_score")
    n = len(values)
    want = [max(1, math.ceil(5 * sum(1 for y in values if y < x) / (n - 1))) for x in values]
    assert got == want


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 50) for _ in range(301)]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    probs = [Fraction(k, 5) for k in range(6)]
    want = np.quantile(np.array(values, dtype=float), [float(p) for p in probs])
    q = exact_quantiles(df, ["x"], probs)["x"]
    assert [float(e) for e in q.edges] == pytest.approx(list(want))


def test_exact_quantiles_of_several_columns_keep_their_types(spark):
    big = 2 ** 60
    rows = [(big + i, Decimal(i) / 100, None) for i in range(5)] + [(None, Decimal("0.04"), None)]
    df = spark.createDataFrame(rows, "a long, b decimal(18,2), c double")
    q = exact_quantiles(df, ["a", "b", "c"], [Fraction(0), Fraction(1, 2), Fraction(1)])
    assert q["a"].edges == [big, big + 2, big + 4]
    assert q["b"].edges == [0, Fraction(25, 1000), Fraction(4, 100)]
    assert (q["b"].n, q["c"].n) == (6, 0)


def test_weighted_positions_are_running_sums(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.randint(1, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(7)
    numbered, total = positions(df, [F.col("k").asc()], weight="w")
    got = {r.k: (r[POS_START], r[POS_END]) for r in numbered.collect()}
    running = 0
    for k, w in rows:
        assert got[k] == (running, running + w)
        running += w
    assert total == running


def test_rule_segments(spark):
    triples = [(4, 4, 4), (3, 4, 4), (2, 3, 3), (4, 2, 2), (4, 3, 2), (2, 2, 2), (3, 3, 3)]
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    got = [r[0] for r in df.select(rule_segment()).collect()]
    assert got == ["High-Value", "Loyal", "At-Risk", "New", "Promising", "Lost", "Regular"]


def test_rule_segments_cover_all_score_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    got = df.select("r_score", "f_score", "m_score", rule_segment().alias("s")).collect()
    for r, f, m, s in got:
        if r >= 4 and f >= 4 and m >= 4:
            assert s == "High-Value"
        elif f >= 4 and m >= 4 and r >= 3:
            assert s == "Loyal"
        elif r <= 2 and f >= 3 and m >= 3:
            assert s == "At-Risk"
        elif r >= 4 and f <= 2 and m <= 2:
            assert s == "New"
        elif r >= 4 and f >= 3 and m <= 2:
            assert s == "Promising"
        elif r <= 2 and f <= 2 and m <= 2:
            assert s == "Lost"
        else:
            assert s == "Regular"


def test_total_segments(spark):
    df = spark.createDataFrame([(s,) for s in [6, 7, 9, 11, 13]], "rfm_score int")
    got = [r[0] for r in df.select(total_segment()).collect()]
    assert got == ["Lost", "New", "At-Risk", "Loyal", "High-Value"]


def test_bands(spark):
    ages = spark.createDataFrame([(a,) for a in [17, 24, 25, 54, 55, None]], "age int")
    assert [r[0] for r in ages.select(age_band("age", "55+")).collect()] == \
        ["18-24", "18-24", "25-34", "45-54", "55+", "55+"]
    inc = spark.createDataFrame([(x,) for x in [29.99, 30.0, 60.0, 100.0, 100.01]], "x double")
    got = [r[0] for r in inc.select(income_band("x")).collect()]
    assert [g.split(" ")[0] for g in got] == ["Low", "Medium", "Medium", "High", "Very"]


def test_exact_rounding_of_halves(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (-5, 1000), (0, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n") * 100, "d", 2)).collect()]
    assert got == [1.01, 12.5, -0.5, 0.0]
    even = spark.createDataFrame([(1, 16), (3, 16), (1, 3)], "n long, d long")
    # 6.25 -> 6.2, 18.75 -> 18.8, 33.33 -> 33.3
    assert [r[0] for r in even.select(percent_half_even("n", "d", 1)).collect()] == [6.2, 18.8, 33.3]
    assert [r[0] for r in even.select(percent_half_up("n", "d", 1)).collect()] == [6.3, 18.8, 33.3]


def test_date_text_parsing(spark):
    texts = ["2024-02-28", "2024-02-28 23:10:05", "2024-02-30", "31/02/2024", "", "N/A", None,
             "2024-2-28", "2023-12-31 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got[0] == dt.datetime(2024, 2, 28) and got[1] == dt.datetime(2024, 2, 28, 23, 10, 5)
    assert got[2:] == [None] * 7


def test_invoice_cancellations_need_capital_c(spark):
    rows = [("C1", "A", None, 1, dt.datetime(2024, 1, 1), 1.0, "9", "X", 1.0),
            ("c1", "A", None, -1, dt.datetime(2024, 1, 1), 1.0, "9", "X", -1.0),
            ("1", "A", None, 1, dt.datetime(2024, 1, 1), 1.0, "9", "X", 1.0)]
    from patronage.sources.tables import SCHEMAS
    lines = spark.createDataFrame(rows, SCHEMAS["invoice_lines"])
    assert sorted(r.invoice for r in adapt_invoices(lines).collect()) == ["1", "c1"]


def test_mean_imputation_and_standardisation(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,), (float("inf"),)], "x double")
    assert [r.x for r in impute_mean(df, ["x"]).collect()] == [1.0, 3.0, 2.0, 2.0]
    two = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, c double")
    z = standardize(two, ["x", "c"], prefix="z_").collect()
    assert [r.z_x for r in z] == [-1.0, 1.0] and [r.z_c for r in z] == [0.0, 0.0]


def test_trailing_target_multipliers(spark):
    as_of = dt.datetime(2024, 12, 31)
    rows = []
    for cid, count in [(1, 4), (2, 5), (3, 10)]:
        rows += [(cid, as_of - dt.timedelta(days=i), Decimal(360) / count) for i in range(count)]
    rows.append((4, as_of - dt.timedelta(days=400), Decimal(100)))
    purchases = spark.createDataFrame(rows, "customer_id long, transaction_date timestamp_ntz, "
                                            "total_amount decimal(18,2)")
    people = spark.createDataFrame([(i,) for i in range(1, 6)], "customer_id long")
    out = trailing_year_target(purchases, people, F.lit(as_of))
    got = {r.customer_id: round(r.ltv_target, 6) for r in out.collect()}
    assert got == {1: 292.0, 2: 365.0, 3: 438.0, 4: 0.0, 5: 0.0}


def test_split_sizes_are_exact_and_repeatable(spark):
    rows = spark.createDataFrame([(i,) for i in range(499)], "customer_id long")
    a = split_rows(rows).collect()
    b = split_rows(rows.repartition(5)).collect()
    assert sum(r.is_test for r in a) == 100
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    folds = [r.fold for r in a if not r.is_test]
    sizes = [folds.count(f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 399


def test_heavy_hitters_stay_within_bound(spark):
    rnd = random.Random(5)
    values = ["hot"] * 3000 + [f"s{rnd.randint(0, 400)}" for _ in range(7000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "seller string").repartition(6)
    got = {r.value: r.estimate for r in misra_gries(df, "seller", 50).collect()}
    true = {v: values.count(v) for v in set(values)}
    bound = len(values) / 51
    assert true["hot"] - got["hot"] <= bound
    for v, est in got.items():
        assert 0 <= true[v] - est <= bound


def test_discrete_silhouette_matches_all_pairs(spark):
    rnd = random.Random(9)
    pts = [(rnd.randint(1, 3), rnd.randint(1, 3), rnd.randint(0, 2)) for _ in range(60)]
    df = spark.createDataFrame(pts, "x int, y int, label int")
    got = silhouette_of_scores(df.selectExpr("x r_score", "y f_score", "0 m_score", "label"), "label").first().silhouette
    arr = np.array([(p[0], p[1]) for p in pts], dtype=float)
    lab = np.array([p[2] for p in pts])
    d = np.sqrt(((arr[:, None] - arr[None]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    assert got == pytest.approx(float(np.mean(s)))


def test_distinct_counts_do_not_multiply_the_purchases(spark):
    rows = spark.createDataFrame(
        [(1, "a", "cash", 2.0, 1), (1, "b", "cash", 4.0, 2), (1, None, "cash", None, 3), (2, None, None, 1.0, 1), (None, "a", "card", 1.0, 1)],
        "customer_id long, product_category string, payment_method string, total_amount double, quantity int")
    found = behaviour_features(rows)
    assert [tuple(r)[1:3] for r in found.orderBy("customer_id").collect()] == [(2, 1), (0, 0)]
    assert "Expand" not in found._jdf.queryExecution().toString()

"""Values at the edges of DOUBLE and LONG, and texts through CSV files."""

import random

from pyspark.sql import functions as F

from patronage.functions.rounding import floor_div
from patronage.operators.rfm import score_equal_width


def test_highest_double_stays_in_the_last_bin(spark):
    rng = random.Random(0)
    for _ in range(400):  # a range in which dividing first would give a sixth bin
        lo, hi = rng.random() * 100, 100 + rng.random() * 1000
        if 5 * (hi - lo) / (hi - lo) > 5 or (5 * (hi - lo)) / (hi - lo) != 5:
            break
    rows = spark.createDataFrame([(1, lo), (2, hi), (3, (lo + hi) / 2)], "customer_id long, monetary double")
    scores = [r[-1] for r in score_equal_width(rows, ["monetary"]).orderBy("customer_id").collect()]
    assert scores == [1, 5, 3]


def test_division_is_exact_above_double_precision(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(-10 ** 18, 10 ** 18), rng.randrange(1, 10 ** 6)) for _ in range(2000)]
    got = spark.createDataFrame(rows, "a long, b long").select("a", "b", floor_div("a", "b").alias("q")).collect()
    assert all(r.q == r.a // r.b for r in got)

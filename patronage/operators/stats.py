"""Distribution figures behind the dashboard charts: equal-width histograms
and box-plot statistics, computed without gathering a group's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.ranking import POS_END, POS_START, positions


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]: bin i covers
    [min + (i-1)w, min + iw), the last bin also holds max; empty bins are
    listed.  If max = min every row is in bin 1 and its edges are both min.
    Integer and decimal values are placed exactly (no division)."""
    spark = df.sparkSession
    values = df.select(F.col(column).alias("x")).filter(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    exact = not isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))
    if lo is None:
        counts = spark.createDataFrame([], "bin int, customer_count long")
        lo_f = hi_f = None
    elif lo == hi:
        counts = values.agg(F.count(F.lit(1)).alias("customer_count")).select(
            F.lit(1).alias("bin"), "customer_count")
        lo_f = hi_f = float(lo)
    else:
        x = F.col("x")
        if exact:
            b = F.lit(1)
            for k in range(1, bins):
                b = b + F.when((x - F.lit(lo)) * bins >= F.lit(hi - lo) * k, 1).otherwise(0)
        else:
            b = F.least(F.floor((x - F.lit(lo)) / F.lit((hi - lo) / bins)) + 1, F.lit(bins))
        counts = values.groupBy(b.cast("int").alias("bin")).agg(
            F.count(F.lit(1)).alias("customer_count"))
        lo_f, hi_f = float(lo), float(hi)
    width = 0.0 if lo_f is None else (hi_f - lo_f) / bins
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo_f is not None and lo_f == hi_f:
        lower = F.lit(lo_f)
        upper = F.lit(lo_f)
    else:
        lower = F.lit(lo_f) + (F.col("bin") - 1) * F.lit(width)
        upper = F.lit(lo_f) + F.col("bin") * F.lit(width)
    return (grid.join(counts, "bin", "left")
            .select("bin", lower.cast("double").alias("lower_edge"),
                    upper.cast("double").alias("upper_edge"),
                    F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count")))


def box_stats(df: DataFrame, by: str, measures: list[str]) -> DataFrame:
    """Per group and measure: n, linear-interpolated quartiles, whiskers at
    the furthest values within 1.5 IQR of the box, and the outlier count.

    Values are counted per (group, measure, value) first; the counted table
    is numbered in (group, measure, value) order by the distributed rank, so
    one group holding most customers is spread over many tasks.
    """
    long = df.select(by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("_m")).select(by, "_m.*")
    counts = (long.filter(F.col("value").isNotNull())
              .groupBy(by, "measure", "value").agg(F.count(F.lit(1)).alias("_count")))
    numbered, _ = positions(counts, [F.col(by).asc(), F.col("measure").asc(),
                                     F.col("value").asc()], weight="_count")
    groups = numbered.groupBy(by, "measure").agg(F.min(POS_START).alias("_g0"),
                                                  F.sum("_count").alias("n"))
    rel = numbered.join(groups, [by, "measure"])
    rs, re_ = F.col(POS_START) - F.col("_g0"), F.col(POS_END) - F.col("_g0")
    aggs, quart = [], {}
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("n") - 1) * q
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when((rs <= lo) & (lo < re_), F.col("value"))).alias(f"_{name}_lo"),
                 F.max(F.when((rs <= hi) & (hi < re_), F.col("value"))).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_frac")]
        quart[name] = (F.col(f"_{name}_lo")
                       + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * F.col(f"_{name}_frac"))
    figures = (rel.groupBy(by, "measure", "n").agg(*aggs)
               .select(by, "measure", "n", *[quart[k].alias(k) for k in quart]))
    fences = figures.select(by, "measure",
                            (F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5).alias("_lf"),
                            (F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5).alias("_uf"))
    v = F.col("value")
    tails = (counts.join(fences, [by, "measure"])
             .groupBy(by, "measure")
             .agg(F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
                  F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
                  F.coalesce(F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), F.col("_count"))),
                             F.lit(0)).cast("long").alias("outliers")))
    return (figures.join(tails, [by, "measure"])
            .select(by, "measure", F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                    "lower_whisker", "upper_whisker", "outliers"))

"""Heavy hitters in one pass: mergeable Misra-Gries summaries.

Each task reduces its rows to at most ``counters`` (value, count) pairs whose
counts under-estimate the true counts by at most (rows of the task) /
(counters + 1).  Summaries are merged by summing counts per value and reducing
again, which keeps the total under-estimate within N / (counters + 1) for N
rows overall (Agarwal et al., "Mergeable summaries", 2012).  Memory per task
and the shuffled data are bounded by ``counters``, however skewed the values.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """(value, estimate) pairs with estimate >= true count - N/(counters+1)."""
    schema = T.StructType([T.StructField("value", df.schema[column].dataType),
                           T.StructField("estimate", T.LongType())])
    cap = counters

    def reduce_summary(counts: pd.Series) -> pd.Series:
        # Keep the top `cap` values after subtracting the (cap+1)-th count.
        if len(counts) <= cap:
            return counts
        ordered = counts.sort_values(ascending=False)
        kept = ordered.iloc[:cap] - ordered.iloc[cap]
        return kept[kept > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Per-task summary, reduced after every batch to keep memory bounded;
        # defined here so it ships by value to the Python workers.
        acc = pd.Series(dtype="int64")
        for pdf in batches:
            acc = acc.add(pdf[column].value_counts(dropna=True), fill_value=0)
            acc = reduce_summary(acc)
        out = pd.DataFrame({"value": acc.index, "estimate": acc.values.astype("int64")})
        yield out

    local = df.select(column).mapInPandas(summarise, schema)
    # Merge: sum per value (at most counters x tasks rows), then reduce again
    # by subtracting the (counters+1)-th largest merged count.  The top
    # counters+1 rows come from a limit, which Spark runs as a top-k in every
    # partition and a merge of those small lists, so no task sees all the
    # merged rows; the cut is then read over those few rows only.
    merged = local.groupBy("value").agg(F.sum("estimate").alias("estimate"))
    order = [F.col("estimate").desc(), F.col("value").asc()]
    top = (merged.orderBy(*order).limit(counters + 1)
           .withColumn("_r", F.row_number().over(Window.orderBy(*order))))
    cut = F.max(F.when(F.col("_r") == counters + 1, F.col("estimate"))).over(Window.partitionBy())
    return (top.withColumn("_cut", F.coalesce(cut, F.lit(0)))
            .filter(F.col("_r") <= counters)
            .select("value", (F.col("estimate") - F.col("_cut")).alias("estimate"))
            .filter(F.col("estimate") > 0))

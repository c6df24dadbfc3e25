"""Recency, frequency and monetary metrics and their 1-5 scores.

Three scoring rules are provided:

* quantile scores: right-closed bins at the exact linearly interpolated
  quintiles (the standard dialect); repeated edges are an error;
* equal-width scores over each metric's range (the compact fallback);
* equal-count tiles with a customer_id tie-break (the SQL dialect).

Recency is reversed in every rule so that recent customers score high.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import calendar_days, elapsed_days
from patronage.functions.segments import weighted_score
from patronage.operators.ranking import add_ntile, exact_quantiles
from patronage.session import checkpointed

METRICS = ("recency", "frequency", "monetary")
SCORES = {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
QUINTILES = [Fraction(k, 5) for k in range(6)]


class RepeatedQuantileEdges(ValueError):
    """Quantile scoring needs distinct bin edges."""


def latest_date(purchases: DataFrame, date: str = "transaction_date") -> Column:
    """The latest purchase date, as a scalar subquery Spark runs once."""
    return purchases.select(F.max(date)).scalar()


def rfm_metrics(purchases: DataFrame, as_of=None, days: str = "elapsed",
                empty_monetary: str = "zero", key: str = "customer_id",
                date: str = "transaction_date", amount: str = "total_amount") -> DataFrame:
    """Per-customer recency, frequency, monetary, order value and first and
    last purchase.

    ``as_of`` defaults to the latest date over all given rows, taken before
    rows without a customer are left out.  ``days`` is ``"elapsed"`` (whole
    24-hour periods) or ``"calendar"`` (date difference).  With
    ``empty_monetary="zero"`` a customer whose amounts are all NULL has
    monetary 0 and order value monetary / rows; with ``"null"`` both follow
    SQL and skip NULL amounts.  One partial + final aggregation on the key, so
    a customer holding a large share of rows is combined map-side.
    """
    money_type = purchases.schema[amount].dataType
    agg = (purchases.groupBy(key)
           .agg(F.max(date).alias("last_purchase_date"),
                F.min(date).alias("first_purchase_date"),
                F.count(F.lit(1)).alias("frequency"),
                F.sum(amount).alias("_sum"),
                F.count(amount).alias("_n_amount")))
    # One row per customer is kept, so the purchases are read only once,
    # however many scores and reports follow.
    agg = checkpointed(agg)
    if as_of is None:
        as_of_col = latest_date(agg, "last_purchase_date")
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of).cast(purchases.schema[date].dataType)
    agg = agg.filter(F.col(key).isNotNull())
    if empty_monetary == "zero":
        zero = F.lit(0).cast(money_type)
        monetary = F.coalesce(F.col("_sum").cast(money_type), zero)
        aov = monetary.cast("double") / F.col("frequency")
    else:
        monetary = F.col("_sum").cast(money_type)
        aov = F.try_divide(F.col("_sum").cast("double"), F.col("_n_amount").cast("double"))
    recency = (elapsed_days(F.col("last_purchase_date"), as_of_col) if days == "elapsed"
               else calendar_days(F.col("last_purchase_date"), as_of_col))
    return agg.select(
        key,
        recency.alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        monetary.alias("monetary"),
        aov.cast("double").alias("avg_order_value"),
        "first_purchase_date", "last_purchase_date")


def _with_score(df: DataFrame, metric: str, score: Column) -> DataFrame:
    s = (F.lit(6) - score) if metric == "recency" else score
    return df.withColumn(SCORES[metric], s.cast("int"))


def quintile_edges(rfm: DataFrame, metrics=METRICS):
    return exact_quantiles(rfm, list(metrics), QUINTILES)


def score_quantile(rfm: DataFrame, metrics=METRICS, edges=None, strict: bool = True) -> DataFrame:
    """Quantile scores: 1 + number of inner quintile edges strictly below the
    value (equivalently max(1, ceil(5b / (n - 1))) with b the count of
    smaller values).  With ``strict`` it raises RepeatedQuantileEdges when an
    edge repeats or there is a single customer; otherwise the formula is
    applied as it stands (equal values always share a score)."""
    edges = edges or quintile_edges(rfm, metrics)
    for m, e in edges.items():
        if strict and not e.distinct:
            raise RepeatedQuantileEdges(
                f"quantile edges of {m} repeat: {[float(x) for x in e.edges]}")
    out = rfm
    for m in metrics:
        out = _with_score(out, m, edges[m].count_below(F.col(m), which=[1, 2, 3, 4]) + 1)
    return out


def equal_width_bins(x: Column, lo, hi, bins: int = 5) -> Column:
    """max(1, ceil(bins (x - lo) / (hi - lo))) for lo < hi, compared without
    division, so the highest value of a DOUBLE column stays in the last bin."""
    lo_l, span = F.lit(lo), F.lit(hi - lo)
    out = F.lit(1)
    for k in range(1, bins):
        out = out + F.when((x - lo_l) * bins > span * k, 1).otherwise(0)
    return out


def score_equal_width(rfm: DataFrame, metrics=METRICS, bins: int = 5) -> DataFrame:
    """Equal-width, right-closed bins over [min, max]; a constant metric
    scores 3.  Only the per-metric min and max reach the driver."""
    aggs = []
    for m in metrics:
        aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    stats = rfm.agg(*aggs).first()
    out = rfm
    for m in metrics:
        lo, hi = stats[f"{m}_min"], stats[f"{m}_max"]
        if lo is None or lo == hi:
            b = F.lit(3)
            out = out.withColumn(SCORES[m], b.cast("int"))
            continue
        out = _with_score(out, m, equal_width_bins(F.col(m), lo, hi, bins))
    return out


def score_auto(rfm: DataFrame, metrics=METRICS) -> DataFrame:
    """Quantile scores when every metric has distinct quintile edges,
    otherwise equal-width scores for all metrics."""
    edges = quintile_edges(rfm, metrics)
    if all(e.distinct for e in edges.values()):
        return score_quantile(rfm, metrics, edges)
    return score_equal_width(rfm, metrics)


def score_ntile(rfm: DataFrame, key: str = "customer_id", tiles: int = 5) -> DataFrame:
    """Equal-count tiles: recency descending, frequency and monetary
    ascending (NULL first), customer_id ascending as the tie-break."""
    out = add_ntile(rfm, [F.col("recency").desc(), F.col(key).asc()], "r_score", tiles)
    out = add_ntile(out, [F.col("frequency").asc(), F.col(key).asc()], "f_score", tiles)
    out = add_ntile(out, [F.col("monetary").asc_nulls_first(), F.col(key).asc()], "m_score", tiles)
    return out


def add_composites(scored: DataFrame, weighted_places: int | None = None) -> DataFrame:
    """rfm_score = r + f + m and the 0.5/0.3/0.2 weighted score."""
    w = weighted_score()
    if weighted_places is not None:
        w = F.round(w, weighted_places)
    return (scored.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
            .withColumn("rfm_weighted_score", w.cast("double")))

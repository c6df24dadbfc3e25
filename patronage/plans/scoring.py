"""Per-customer RFM scorings of the purchase log, shared by the reports.

* standard: whole elapsed days, exact quantile scores, seven rule segments;
* SQL dialect: calendar days, equal-count tiles with a customer_id
  tie-break, seven rule segments.

Each scoring reduces the fact table to one row per customer and checkpoints
that table, so the three score passes and every report built on it read the
small table instead of re-running the deduplication of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.segments import rule_priority, rule_segment
from patronage.operators.rfm import (add_composites, rfm_metrics, score_ntile,
                                     score_quantile)
from patronage.session import checkpointed
from patronage.sources.purchases import customers, purchases

STANDARD_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "avg_order_value",
                    "first_purchase_date", "last_purchase_date", "r_score", "f_score",
                    "m_score", "rfm_score", "rfm_weighted_score", "segment",
                    "segment_priority"]

NTILE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "avg_order_value",
                 "r_score", "f_score", "m_score", "rfm_score", "rfm_weighted_score",
                 "segment"]


def score_standard(purchase_rows: DataFrame, as_of=None, strict: bool = True) -> DataFrame:
    """Standard scoring of current purchase rows (null customers included;
    they set as_of and are then left out).  ``strict`` fails on repeated
    quintile edges."""
    metrics = rfm_metrics(purchase_rows, as_of=as_of, days="elapsed", empty_monetary="zero")
    scored = add_composites(score_quantile(metrics, strict=strict))
    return (scored.withColumn("segment", rule_segment())
            .withColumn("segment_priority", rule_priority())
            .select(*STANDARD_COLUMNS))


def standard_scores(spark: SparkSession, root: str) -> DataFrame:
    """Standard-dialect scores of every purchasing customer."""
    return score_standard(purchases(spark, root))


def score_sql_dialect(purchase_rows: DataFrame, keep: DataFrame | None = None) -> DataFrame:
    """SQL-dialect scoring.  ``keep`` (a one-column customer_id frame)
    restricts the tiled customers while as_of still comes from all rows."""
    metrics = rfm_metrics(purchase_rows, days="calendar", empty_monetary="null")
    if keep is not None:
        metrics = checkpointed(metrics.join(keep, "customer_id", "left_semi"))
    scored = add_composites(score_ntile(metrics), weighted_places=2)
    return scored.withColumn("segment", rule_segment()).select(*NTILE_COLUMNS)


def ntile_scores(spark: SparkSession, root: str) -> DataFrame:
    """SQL-dialect scores of every purchasing customer."""
    return score_sql_dialect(purchases(spark, root))


def ntile_scores_of_known_customers(spark: SparkSession, root: str) -> DataFrame:
    """SQL-dialect scores tiled over customers present in the customer table."""
    known = customers(spark, root).select("customer_id")
    return score_sql_dialect(purchases(spark, root), keep=known)


def customer_segments(scores: DataFrame) -> DataFrame:
    """The narrow segment view of a standard scoring."""
    return scores.select("customer_id", "segment", "segment_priority", "rfm_score",
                         "rfm_weighted_score")


def segment_of_purchases(purchase_rows: DataFrame, scores: DataFrame,
                         by: str) -> DataFrame:
    """Purchases of scored customers, pre-aggregated per (customer, ``by``)
    before they meet the per-customer segments, so a customer with a huge
    share of rows contributes one row per value of ``by`` to the join."""
    per_customer = (purchase_rows.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", by)
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         F.sum("total_amount").alias("_revenue"),
                         F.count("total_amount").alias("_amounts")))
    return per_customer.join(scores.select("customer_id", "segment"), "customer_id")

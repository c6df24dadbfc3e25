"""Reports over RFM segments of the purchase log.

Every report aggregates the per-customer scores (or purchases pre-aggregated
per customer) and only then computes shares, over a handful of segment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.bands import age_band
from patronage.functions.rounding import (mean_double, money_mean_half_up,
                                          percent_half_up, ratio_half_up)
from patronage.operators.shares import grand_total, group_total
from patronage.plans.scoring import (ntile_scores, ntile_scores_of_known_customers,
                                     segment_of_purchases)
from patronage.sources.purchases import customers, purchases


def segment_report(scores: DataFrame) -> DataFrame:
    """Per segment: customers, share, and rounded means of monetary,
    frequency, recency and total score."""
    g = (scores.groupBy("segment")
         .agg(F.count(F.lit(1)).alias("customer_count"),
              F.sum("monetary").alias("_money"), F.count("monetary").alias("_n_money"),
              F.sum("frequency").alias("_freq"), F.sum("recency").alias("_rec"),
              F.sum("rfm_score").alias("_score")))
    return g.select(
        "segment", "customer_count",
        percent_half_up("customer_count", grand_total("customer_count")).alias("percentage"),
        money_mean_half_up("_money", "_n_money").alias("avg_monetary"),
        ratio_half_up("_freq", "customer_count").alias("avg_frequency"),
        ratio_half_up("_rec", "customer_count").alias("avg_recency"),
        ratio_half_up("_score", "customer_count").alias("avg_rfm_score"))


def rfm_ntile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer SQL-dialect scores and segments."""
    return ntile_scores(spark, root)


def rfm_sql_segment_report(spark: SparkSession, root: str) -> DataFrame:
    """How large and how valuable each segment is, SQL-dialect scoring."""
    return segment_report(ntile_scores(spark, root))


def segment_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, customer type, gender and age band: counts and means.
    Only customers in the customer table are tiled."""
    scores = ntile_scores_of_known_customers(spark, root)
    people = customers(spark, root).select("customer_id", "customer_type", "gender", "age")
    joined = scores.join(people, "customer_id").withColumn("age_group", age_band("age", "55+"))
    g = (joined.groupBy("segment", "customer_type", "gender", "age_group")
         .agg(F.count(F.lit(1)).alias("customer_count"),
              F.sum("monetary").alias("_money"), F.count("monetary").alias("_n_money"),
              F.sum("frequency").alias("_freq"), F.sum("rfm_score").alias("_score")))
    return g.select(
        "segment", "customer_type", "gender", "age_group", "customer_count",
        money_mean_half_up("_money", "_n_money").alias("avg_monetary"),
        ratio_half_up("_freq", "customer_count").alias("avg_frequency"),
        ratio_half_up("_score", "customer_count").alias("avg_rfm_score"))


def _segment_mix(spark: SparkSession, root: str, by: str, share_name: str) -> DataFrame:
    rows = purchases(spark, root)
    per = segment_of_purchases(rows, ntile_scores(spark, root), by)
    g = (per.groupBy("segment", by)
         .agg(F.sum("_rows").alias("transaction_count"),
              F.sum("_revenue").alias("total_revenue"),
              F.sum("_amounts").alias("_amounts")))
    seg_rows = group_total("transaction_count", "segment")
    return g.select(
        "segment", by, F.col("transaction_count").cast("long").alias("transaction_count"),
        F.col("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
        mean_double("total_revenue", "_amounts").alias("avg_transaction_value"),
        percent_half_up("transaction_count", seg_rows).alias(share_name))


def segment_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and product category: rows, revenue, mean and share of
    the segment's rows."""
    return _segment_mix(spark, root, "product_category", "category_percentage")


def segment_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and payment method: rows, revenue, mean and share of the
    segment's rows."""
    return _segment_mix(spark, root, "payment_method", "method_percentage")


def top_rfm_customers(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The best customers by total score, then spend, with type, city and
    segment (top-k, planned as TakeOrderedAndProject)."""
    scores = ntile_scores_of_known_customers(spark, root)
    people = customers(spark, root).select("customer_id", "customer_type", "city")
    top = (scores.orderBy(F.col("rfm_score").desc(), F.col("monetary").desc_nulls_last(),
                          F.col("customer_id").asc())
           .limit(n))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rfm_score").desc(), F.col("monetary").desc_nulls_last(),
                       F.col("customer_id").asc())))
    return ranked.join(people, "customer_id", "left").select(
        F.col("rank").cast("int"), "customer_id", "customer_type", "city", "recency",
        "frequency", "monetary", "avg_order_value", "rfm_score", "segment")


def segment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per segment plus an Overall row: customers, rounded means, revenue."""
    scores = ntile_scores(spark, root)
    g = (scores.rollup("segment")
         .agg(F.grouping("segment").alias("_overall"),
              F.count(F.lit(1)).alias("total_customers"),
              F.sum("recency").alias("_rec"), F.sum("frequency").alias("_freq"),
              F.sum("monetary").alias("_money"), F.count("monetary").alias("_n_money"),
              F.sum("rfm_score").alias("_score")))
    return g.select(
        F.when(F.col("_overall") == 1, "Overall").otherwise(F.col("segment")).alias("segment"),
        "total_customers",
        ratio_half_up("_rec", "total_customers").alias("avg_recency"),
        ratio_half_up("_freq", "total_customers").alias("avg_frequency"),
        money_mean_half_up("_money", "_n_money").alias("avg_monetary"),
        ratio_half_up("_score", "total_customers").alias("avg_rfm_score"),
        F.col("_money").cast("decimal(18,2)").alias("total_revenue"))

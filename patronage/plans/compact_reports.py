"""Compact-dialect scoring of the three shop shapes and its reports.

Compact scoring: whole elapsed days, quantile scores when every metric's
quintile edges are distinct (equal-width scores for all metrics otherwise),
and five segments cut on the total score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.bands import age_band, income_band
from patronage.functions.rounding import percent_half_up
from patronage.functions.segments import total_priority, total_segment
from patronage.operators.heavy_hitters import misra_gries
from patronage.operators.rfm import rfm_metrics, score_auto
from patronage.operators.shares import grand_total
from patronage.session import checkpointed, dataset_tag, output_dir
from patronage.sources.adapters import adapt_invoices, adapt_order_lines, adapt_retail, load_bundle
from patronage.sources.tables import read_table

COMPACT_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
                   "m_score", "rfm_score", "segment", "segment_priority"]


def score_compact(transactions: DataFrame) -> DataFrame:
    """Compact scores of canonical transactions (as_of = their latest date;
    rows without a customer are then left out)."""
    metrics = rfm_metrics(transactions, days="elapsed", empty_monetary="zero")
    metrics = metrics.withColumn("monetary", F.col("monetary").cast("double"))
    scored = score_auto(metrics)
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return (scored.withColumn("rfm_score", total.cast("int"))
            .withColumn("segment", total_segment("rfm_score"))
            .withColumn("segment_priority", total_priority("segment"))
            .select(*COMPACT_COLUMNS))


def retail_transactions(spark: SparkSession, root: str) -> DataFrame:
    return adapt_retail(read_table(spark, root, "retail_receipts"))[0]


def retail_scores(spark: SparkSession, root: str) -> DataFrame:
    """Compact scores of retail-shop customers."""
    return score_compact(retail_transactions(spark, root))


def compact_scores(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Compact scores of the bundle ``kind`` (unknown kinds raise)."""
    return score_compact(load_bundle(spark, root, kind).transactions)


def segment_statistics_of(scores: DataFrame, by: str = "segment") -> DataFrame:
    """Mean and sample deviation of recency and frequency, mean and sum of
    monetary, mean score; every value rounded half to even to 2 places."""
    def r(c):
        return F.bround(c.cast("double"), 2)

    return scores.groupBy(by).agg(
        r(F.avg("recency")).alias("recency_mean"), r(F.stddev_samp("recency")).alias("recency_std"),
        r(F.avg("frequency")).alias("frequency_mean"), r(F.stddev_samp("frequency")).alias("frequency_std"),
        r(F.avg(F.col("monetary").cast("double"))).alias("monetary_mean"),
        r(F.sum(F.col("monetary").cast("double"))).alias("monetary_sum"),
        r(F.avg("rfm_score")).alias("rfm_score_mean"))


def rfm_compact_job(spark: SparkSession, root: str, kind: str = "retail",
                    out: str | None = None) -> DataFrame:
    """Score a shop's customers in the compact dialect and write the scores
    and segment statistics (overwriting).  Returns the scores as written."""
    out = out or output_dir(spark, dataset_tag(root), f"compact-{kind}")
    scores = checkpointed(compact_scores(spark, root, kind))
    scores.write.mode("overwrite").parquet(f"{out}/rfm_scores")
    segment_statistics_of(scores).write.mode("overwrite").parquet(f"{out}/segment_statistics")
    return spark.read.parquet(f"{out}/rfm_scores")


def rfm_compact_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Compact scores of invoice-shop customers, cancellations dropped."""
    return score_compact(adapt_invoices(read_table(spark, root, "invoice_lines")))


def rfm_compact_marketplace(spark: SparkSession, root: str) -> DataFrame:
    """Compact scores of marketplace buyer records, order lines as purchases."""
    return score_compact(adapt_order_lines(read_table(spark, root, "market_orders"),
                                           read_table(spark, root, "market_order_lines")))


def retail_quarantine_path(spark: SparkSession, root: str) -> str:
    """Where the raw retail receipts with unreadable dates are written."""
    return output_dir(spark, dataset_tag(root), "retail_quarantine")


def adapt_retail_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Retail receipts as canonical transactions; raw receipts whose date
    cannot be read are written to the quarantine table instead."""
    readable, unreadable = adapt_retail(read_table(spark, root, "retail_receipts"))
    unreadable.write.mode("overwrite").parquet(retail_quarantine_path(spark, root))
    return readable


def adapt_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines as canonical rows, cancellation invoices dropped."""
    return adapt_invoices(read_table(spark, root, "invoice_lines"))


def adapt_marketplace_orders(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace order lines matched to their orders, line total = price + freight."""
    return adapt_order_lines(read_table(spark, root, "market_orders"),
                             read_table(spark, root, "market_order_lines"))


def _distribution(df: DataFrame, group: str) -> DataFrame:
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("customer_count"))
    return g.select(group, "customer_count",
                    percent_half_up("customer_count", grand_total("customer_count")).alias("percentage"))


def age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Retail members per age band, share of members of known age."""
    m = read_table(spark, root, "retail_members").filter(F.col("Age").isNotNull())
    return _distribution(m.select(age_band("Age").alias("age_group")), "age_group")


def gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Retail members per gender as written, share of known genders."""
    m = read_table(spark, root, "retail_members").filter(F.col("Gender").isNotNull())
    return _distribution(m.select(F.col("Gender").alias("gender")), "gender")


def income_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Retail members per income band, share of known incomes."""
    m = read_table(spark, root, "retail_members").filter(F.col("Annual_Income_k").isNotNull())
    return _distribution(m.select(income_band("Annual_Income_k").alias("income_group")), "income_group")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Retail receipts, revenue and mean amount per month start."""
    tx = retail_transactions(spark, root)
    return (tx.groupBy(F.date_trunc("month", "transaction_date").cast("timestamp_ntz").alias("month"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.avg("total_amount").alias("avg_transaction_value")))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Retail revenue per category with its share of all revenue."""
    r = read_table(spark, root, "retail_receipts").filter(F.col("ProductCategory").isNotNull())
    g = (r.groupBy(F.col("ProductCategory").alias("product_category"))
         .agg(F.count(F.lit(1)).alias("transaction_count"),
              F.sum("TotalAmount").alias("total_revenue"),
              F.avg("TotalAmount").alias("avg_transaction_value")))
    share = F.round(F.col("total_revenue") * 100 / grand_total("total_revenue"), 2)
    return g.select("product_category", "transaction_count", "total_revenue",
                    "avg_transaction_value", share.alias("revenue_percentage"))


def top_spenders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The retail customers who spent most (top-k, ties by customer_id)."""
    tx = retail_transactions(spark, root)
    per = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spent"),
        F.avg("total_amount").alias("avg_transaction_value"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"))
    order = [F.col("total_spent").desc(), F.col("customer_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "transaction_count", "total_spent", "avg_transaction_value",
                      "first_purchase", "last_purchase")


def rfm_score_cells(spark: SparkSession, root: str) -> DataFrame:
    """Customers per occupied (r, f, m) score cell."""
    s = retail_scores(spark, root)
    g = s.groupBy("r_score", "f_score", "m_score").agg(F.count(F.lit(1)).alias("customer_count"))
    return g.select("r_score", "f_score", "m_score",
                    (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"),
                    "customer_count",
                    percent_half_up("customer_count", grand_total("customer_count")).alias("percentage"))


def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per compact segment: customers and share, means, revenue and share."""
    s = retail_scores(spark, root)
    g = s.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("recency").alias("avg_recency_days"), F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"), F.sum("monetary").alias("total_revenue"))
    rev_share = F.round(F.col("total_revenue") * 100 / grand_total("total_revenue"), 2)
    return g.select("segment", "customer_count",
                    percent_half_up("customer_count", grand_total("customer_count")).alias("customer_percentage"),
                    "avg_recency_days", "avg_frequency", "avg_monetary", "total_revenue",
                    rev_share.alias("revenue_percentage"))


def segment_score_range(spark: SparkSession, root: str) -> DataFrame:
    """Per compact segment: min, max, mean and sample deviation of the total score."""
    s = retail_scores(spark, root)
    return s.groupBy("segment").agg(
        F.min("rfm_score").alias("min_rfm_score"), F.max("rfm_score").alias("max_rfm_score"),
        F.avg("rfm_score").alias("avg_rfm_score"), F.stddev_samp("rfm_score").alias("rfm_score_std"))


def retention_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per compact segment: customers, mean recency and a risk label."""
    s = retail_scores(spark, root)
    g = s.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"),
                                 F.avg("recency").alias("avg_recency_days"))
    label = (F.when(F.col("avg_recency_days") > 90, "High Risk")
             .when(F.col("avg_recency_days") > 60, "Medium Risk").otherwise("Low Risk"))
    return g.select("segment", "customer_count", "avg_recency_days", label.alias("retention_risk"))


def segment_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per compact segment statistics, as saved with the compact scores."""
    return segment_statistics_of(retail_scores(spark, root))


def approx_top_sellers(spark: SparkSession, root: str, n: int = 20, counters: int = 2000) -> DataFrame:
    """The heaviest marketplace sellers by order lines from one pass of
    bounded-memory summaries; each estimate is within N / (counters + 1) of
    the true count, N the number of lines."""
    lines = read_table(spark, root, "market_order_lines")
    top = misra_gries(lines, "seller_id", counters)
    return (top.orderBy(F.col("estimate").desc(), F.col("value").asc()).limit(n)
            .select(F.col("value").alias("seller_id"), F.col("estimate").cast("long").alias("approx_lines")))

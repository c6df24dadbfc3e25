"""Headline, category, monthly and cohort reports of the purchase log.

All run over the current version of each transaction.  Grouped reports are
single aggregations with map-side combine; shares are windows over the
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import calendar_days
from patronage.functions.rounding import (mean_double, percent_half_up,
                                          ratio_half_up)
from patronage.operators.shares import grand_total
from patronage.sources.purchases import customers, purchases
from patronage.sources.tables import read_table


def transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Customers, transactions, revenue and mean amount of the log."""
    p = purchases(spark, root)
    return p.agg(F.count_distinct("customer_id").alias("total_customers"),
                 F.count(F.lit(1)).alias("total_transactions"),
                 F.sum("total_amount").cast("decimal(18,2)").alias("total_revenue"),
                 mean_double(F.sum("total_amount"), F.count("total_amount")).alias("avg_transaction_value"))


def date_span(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest purchase and the calendar days between them."""
    p = purchases(spark, root)
    g = p.agg(F.min("transaction_date").alias("earliest_transaction"),
              F.max("transaction_date").alias("latest_transaction"))
    return g.select("earliest_transaction", "latest_transaction",
                    calendar_days("earliest_transaction", "latest_transaction").alias("days_span"))


def city_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers per city as written, with each city's share."""
    g = customers(spark, root).groupBy("city").agg(F.count(F.lit(1)).alias("customer_count"))
    return g.select("city", "customer_count",
                    percent_half_up("customer_count", grand_total("customer_count")).alias("percentage"))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per category: rows, revenue, mean amount and share of all rows."""
    g = (purchases(spark, root).groupBy("product_category")
         .agg(F.count(F.lit(1)).alias("transaction_count"),
              F.sum("total_amount").alias("_revenue"), F.count("total_amount").alias("_n")))
    return g.select("product_category", "transaction_count",
                    F.col("_revenue").cast("decimal(18,2)").alias("total_revenue"),
                    mean_double("_revenue", "_n").alias("avg_transaction_value"),
                    percent_half_up("transaction_count", grand_total("transaction_count"))
                    .alias("percentage"))


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: rows, revenue, mean amount, distinct customers."""
    p = purchases(spark, root)
    g = (p.groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("transaction_count"),
              F.sum("total_amount").alias("_revenue"), F.count("total_amount").alias("_n"),
              F.count_distinct("customer_id").alias("unique_customers")))
    return g.select(F.col("year").cast("int"), F.col("month").cast("int"), "transaction_count",
                    F.col("_revenue").cast("decimal(18,2)").alias("total_revenue"),
                    mean_double("_revenue", "_n").alias("avg_transaction_value"),
                    "unique_customers")


def approx_monthly_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct customers (relative
    standard deviation ``rsd``) and exact transactions; one pass, fixed-size
    sketches merged map-side."""
    p = purchases(spark, root)
    return (p.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                 F.count(F.lit(1)).alias("transactions")))


def cohort_retention(spark: SparkSession, root: str, thresholds=(30, 90, 180)) -> DataFrame:
    """Per first-purchase month: size, customers whose first-to-last span is
    over each threshold, and mean rows per customer."""
    p = purchases(spark, root).filter(F.col("customer_id").isNotNull())
    per = (p.groupBy("customer_id")
           .agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"),
                F.count(F.lit(1)).alias("rows")))
    per = per.select((F.year("first") * 100 + F.month("first")).cast("int").alias("cohort_month"),
                     calendar_days("first", "last").alias("span"), "rows")
    g = per.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.count_if(F.col("span") > t).alias(f"retained_{t}_days") for t in thresholds],
        F.sum("rows").alias("_rows"))
    return g.select("cohort_month", "cohort_size", *[f"retained_{t}_days" for t in thresholds],
                    ratio_half_up("_rows", "cohort_size").alias("avg_transactions_per_customer"))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: customers, transactions, revenue, mean amount, the most
    common category and customers per type.

    Purchases are grouped once by category (a few rows), and every purchase
    figure is read from that; customers are grouped once by type.  Each
    input is thus deduplicated and scanned once."""
    per_category = (purchases(spark, root).groupBy("product_category")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"),
                         F.count("total_amount").alias("k")))
    named = F.col("product_category").isNotNull()
    money = per_category.agg(F.struct(
        F.coalesce(F.sum("n"), F.lit(0)).alias("transactions"),
        F.sum("s").cast("decimal(18,2)").alias("total_revenue"),
        mean_double(F.sum("s"), F.sum("k")).alias("avg_amount"),
        # Most purchases first, then the smallest name; unnamed rows skipped.
        F.min_by(F.when(named, F.col("product_category")),
                 F.when(named, F.struct(-F.col("n"), F.col("product_category"))))
        .alias("top_category")).alias("m")).scalar()
    people = (customers(spark, root).groupBy("customer_type").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.struct(F.coalesce(F.sum("n"), F.lit(0)).alias("customers"),
                            F.map_from_entries(F.collect_list(F.struct("customer_type", "n")))
                            .alias("customers_by_type")).alias("c")).scalar())
    return spark.range(1).select(
        people["customers"].cast("long").alias("customers"),
        money["transactions"].cast("long").alias("transactions"),
        money["total_revenue"].alias("total_revenue"),
        money["avg_amount"].alias("avg_amount"),
        money["top_category"].alias("top_category"),
        people["customers_by_type"].alias("customers_by_type"))


def line_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose stored total differs from price x quantity."""
    p = purchases(spark, root)
    expected = (F.col("price") * F.col("quantity")).cast("decimal(18,2)")
    return (p.filter(F.col("price").isNotNull() & F.col("total_amount").isNotNull()
                     & (F.col("total_amount") != F.col("price") * F.col("quantity")))
            .select("transaction_id", "price", "quantity", "total_amount",
                    expected.alias("expected_total"),
                    (F.col("total_amount") - expected).cast("decimal(18,2)").alias("difference")))


def seasonal_uplift(spark: SparkSession, root: str, factor: float = 1.5,
                    months=(11, 12)) -> DataFrame:
    """Scale quantity (ceiling) and price (cents, half to even) by the
    clipped factor in the season's months and recompute the total."""
    from decimal import Decimal
    f = min(max(Decimal(str(factor)), Decimal(1)), Decimal(3))
    p = purchases(spark, root)
    in_season = F.month("transaction_date").isin(list(months))
    quantity = F.when(in_season, F.ceil(F.col("quantity") * F.lit(f))).otherwise(F.col("quantity")).cast("int")
    price = F.when(in_season, F.bround(F.col("price") * F.lit(f), 2)).otherwise(F.col("price")).cast("decimal(18,2)")
    return (p.select("transaction_id", "transaction_date", price.alias("price"), quantity.alias("quantity"))
            .withColumn("total_amount", (F.col("price") * F.col("quantity")).cast("decimal(18,2)")))


def orphan_purchases(spark: SparkSession, root: str) -> DataFrame:
    """purchase_log rows, as delivered, whose non-null customer is missing
    from the customer table (an anti join; null keys are not orphans)."""
    log = read_table(spark, root, "purchase_log")
    known = read_table(spark, root, "shoppers").select("customer_id").filter(F.col("customer_id").isNotNull())
    return log.filter(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_anti").select(*log.columns)

"""Incremental refresh of per-customer purchase metrics.

The purchase log arrives in daily batches (by the date of ``loaded_at``).
Each merge keeps the current version of every transaction and the figures of
every customer and purchase day, rewriting only the days it touches.  The
metrics table, one row per customer, is rolled up from those figures, so it
always equals a full recompute over everything loaded so far and no run reads
the purchase history again.  Merged dates are recorded last; a run that stopped
before that repeats its merge, which changes nothing that was already merged.

Several pending dates are merged in one pass when a run catches up: the
latest-version rule does not depend on the order of merging, so the result
equals merging them one date at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import dataset_tag, output_dir
from patronage.sources.tables import read_table
from patronage.streaming.purchases import PurchaseMerger
from patronage.streaming.store import partition_values, read_if_exists

CUSTOMER_DAY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("purchases", T.LongType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("first_purchase_date", T.TimestampNTZType()),
    T.StructField("last_purchase_date", T.TimestampNTZType()),
    T.StructField("purchase_day", T.DateType())])
METRICS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DecimalType(18, 2)),
    T.StructField("first_purchase_date", T.TimestampNTZType()),
    T.StructField("last_purchase_date", T.TimestampNTZType())])
BATCH_LOG_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType())])


def customer_days(rows: DataFrame) -> DataFrame:
    """Purchases, revenue (0 when all amounts are NULL), first and last
    purchase per customer and purchase day; rows without a customer drop out."""
    return rows.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "purchase_day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"))


def customer_metrics(days: DataFrame) -> DataFrame:
    """One row per customer from the figures of ``customer_days``."""
    return days.groupBy("customer_id").agg(
        F.sum("purchases").alias("frequency"),
        F.sum("revenue").cast("decimal(18,2)").alias("monetary"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"))


class MetricsRefresher:
    """Purchases, customer days, metrics and merged dates under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.merge = PurchaseMerger(spark, f"{base}/purchases", f"{base}/customer_days",
                                    customer_days, CUSTOMER_DAY_SCHEMA)
        self.metrics_path, self.log_path = f"{base}/metrics", f"{base}/merged_batches"

    def last_merged(self) -> dt.date | None:
        log = read_if_exists(self.spark, self.log_path, BATCH_LOG_SCHEMA)
        return log.select(F.max("batch_date")).first()[0]

    def run(self, log: DataFrame, until: dt.date | None = None) -> None:
        """Merge every pending daily batch (after the last recorded one, up
        to ``until``) and record their dates."""
        day = F.to_date("loaded_at")
        last = self.last_merged()
        pending = log
        if last is not None:
            pending = pending.filter(day > F.lit(last))
        if until is not None:
            pending = pending.filter(day <= F.lit(until))
        dates = partition_values(pending.select(day.alias("d")), "d")
        if not dates:
            return
        self.merge(pending, 0)
        customer_metrics(self.merge.daily.read()).write.mode("overwrite").parquet(self.metrics_path)
        (self.spark.createDataFrame([(d,) for d in dates], BATCH_LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))

    def table(self) -> DataFrame:
        return read_if_exists(self.spark, self.metrics_path, METRICS_SCHEMA)


def rfm_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge all pending daily batches of the purchase log into the stored
    metrics table and return it."""
    base = output_dir(spark, dataset_tag(root), "rfm_refresh")
    refresher = MetricsRefresher(spark, base)
    refresher.run(read_table(spark, root, "purchase_log"))
    return refresher.table()

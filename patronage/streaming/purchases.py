"""Streaming ingest of the purchase log and streaming daily revenue.

The log is read as a file stream with a declared schema.  Every micro-batch
is merged into a current-version purchases table partitioned by purchase
day: a transaction's latest ``loaded_at`` wins, so redelivered copies change
nothing and corrections replace the earlier version however late they come.
The merge rewrites only the days the batch touches, and the daily figures
are recomputed for exactly those days, so a late row counts in the day it
belongs to.

A correction may carry another purchase time than the version it replaces.
An append-only index (transaction_id, purchase_day) therefore remembers every
day a transaction was ever seen in.  It is written before the tables change, so
a batch that stopped between any two writes finds the same days when it is
replayed.  Progress lives in the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import checkpoint_dir, checkpointed, dataset_tag, output_dir
from patronage.sources.purchases import current_versions
from patronage.sources.tables import SCHEMAS
from patronage.streaming.store import (PartitionedStore, in_partitions, partition_values,
                                       read_if_exists)

LOG_COLUMNS = [f.name for f in SCHEMAS["purchase_log"].fields]
SINK_SCHEMA = T.StructType(SCHEMAS["purchase_log"].fields
                           + [T.StructField("purchase_day", T.DateType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("purchases", T.LongType()), T.StructField("customers", T.LongType()),
    T.StructField("revenue", T.DecimalType(18, 2)), T.StructField("late_rows", T.LongType()),
    T.StructField("purchase_day", T.DateType())])

# A row is late when it reaches the log more than this long after the purchase.
LATE_AFTER_HOURS = 24

INDEX_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("purchase_day", T.DateType())])

# Matches the log as one file and as a folder of part files.
LOG_GLOB = "{purchase_log}.parquet"


def purchase_log_stream(spark: SparkSession, folder: str, file_glob: str = "purchase_log*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The purchase log in ``folder`` as a stream (declared schema), from all
    files and folders of files that match ``file_glob``, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS["purchase_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def daily_figures(rows: DataFrame) -> DataFrame:
    """Per purchase day: rows, distinct customers, revenue, late rows."""
    late = F.col("loaded_at") > F.col("transaction_date") + F.make_dt_interval(
        F.lit(0), F.lit(LATE_AFTER_HOURS))
    return rows.groupBy("purchase_day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.count_if(late).alias("late_rows"))


class PurchaseMerger:
    """foreachBatch function merging batches into the current-version table
    and, with ``daily_path``, refreshing the ``figures`` of the touched days.
    The index of days lives beside the table, at ``<sink_path>_ids``."""

    def __init__(self, spark: SparkSession, sink_path: str, daily_path: str | None = None,
                 figures=daily_figures, figures_schema: T.StructType = DAILY_SCHEMA):
        self.spark, self.figures = spark, figures
        self.sink = PartitionedStore(spark, sink_path, SINK_SCHEMA, "purchase_day")
        self.index_path = sink_path.rstrip("/") + "_ids"
        self.daily = PartitionedStore(spark, daily_path, figures_schema, "purchase_day") if daily_path else None

    def _remember_days(self, seen: DataFrame) -> list:
        """Every day that a transaction of ``seen`` was or is now seen in."""
        first, last = seen.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        # Files of the index cover narrow id ranges, so the scan skips most.
        known = read_if_exists(self.spark, self.index_path, INDEX_SCHEMA).filter(
            F.col("transaction_id").between(F.lit(first), F.lit(last)))
        earlier = known.join(seen.select("transaction_id"), "transaction_id", "left_semi")
        days = set(partition_values(seen, "purchase_day")) | set(partition_values(earlier, "purchase_day"))
        new = checkpointed(seen.join(known, ["transaction_id", "purchase_day"], "left_anti"))
        (new.repartitionByRange("transaction_id").sortWithinPartitions("transaction_id")
         .write.mode("append").parquet(self.index_path))
        return list(days)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = checkpointed(current_versions(batch.select(*LOG_COLUMNS)).withColumn(
            "purchase_day", F.to_date("transaction_date")))
        if fresh.isEmpty():
            return
        days = self._remember_days(fresh.select("transaction_id", "purchase_day"))
        touched = self.sink.read().filter(in_partitions("purchase_day", days))
        self.sink.replace_partitions(current_versions(touched.unionByName(fresh)), days)
        if self.daily is not None:
            after = self.sink.read().filter(in_partitions("purchase_day", days))
            self.daily.replace_partitions(self.figures(after), days)


def run_purchase_stream(spark: SparkSession, folder: str, sink_path: str, checkpoint_path: str,
                        daily_path: str | None = None, file_glob: str = "purchase_log*.parquet",
                        max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, then stop (restartable)."""
    stream = purchase_log_stream(spark, folder, file_glob, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(PurchaseMerger(spark, sink_path, daily_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _locations(spark: SparkSession, root: str, name: str):
    base = output_dir(spark, dataset_tag(root), name)
    checkpoint_dir(spark)
    return base


def purchase_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the purchase log into the current-version purchases table and
    return the table (one row per transaction_id, log columns only)."""
    base = _locations(spark, root, "purchase_stream")
    run_purchase_stream(spark, root, f"{base}/purchases", f"{base}/_checkpoint",
                        daily_path=f"{base}/daily_revenue", file_glob=LOG_GLOB)
    return PartitionedStore(spark, f"{base}/purchases", SINK_SCHEMA, "purchase_day").read().select(*LOG_COLUMNS)


def daily_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the purchase log and return daily purchases, customers,
    revenue and late rows by purchase day."""
    base = _locations(spark, root, "purchase_stream")
    run_purchase_stream(spark, root, f"{base}/purchases", f"{base}/_checkpoint",
                        daily_path=f"{base}/daily_revenue", file_glob=LOG_GLOB)
    daily = PartitionedStore(spark, f"{base}/daily_revenue", DAILY_SCHEMA, "purchase_day").read()
    return daily.select("purchase_day", "purchases", "customers", "revenue", "late_rows")

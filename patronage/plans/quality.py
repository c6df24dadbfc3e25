"""Load confirmation and data-quality checks run as queries: row counts,
missing cells, duplicate and orphan keys, typed loading with quarantine,
dense surrogate keys and the purchase table layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.ranking import POS_START, positions
from patronage.session import checkpointed, dataset_tag, output_dir
from patronage.sources.files import read_input
from patronage.sources.layout import write_layout
from patronage.sources.purchases import current_versions, distinct_customers
from patronage.sources.tables import INPUT_TABLES, SCHEMAS, read_table

# Tables whose key must be unique, and the key as text.
PRIMARY_KEYS = {
    "shoppers": "CAST(customer_id AS STRING)",
    "purchase_log": "CAST(transaction_id AS STRING)",
    "retail_receipts": "CAST(TransactionID AS STRING)",
    "market_orders": "order_id",
    "market_order_lines": "concat(order_id, '#', CAST(order_item_id AS STRING))",
}

BROADCAST_KEYS = 1_000_000  # repeated keys that may be sent to every task

# Order of the dense invoice-line key: every column, NULL first.
INVOICE_LINE_ORDER = ["InvoiceDate", "Invoice", "StockCode", "Description", "Quantity", "Price",
                      "CustomerID", "Country", "TotalAmount"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every input table as delivered."""
    return _union([read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(t).alias("table_name"), "row_count") for t in INPUT_TABLES])


def _missing(c: str, kind) -> F.Column:
    miss = F.col(c).isNull()
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        miss = miss | F.isnan(F.col(c))
    return F.count_if(miss)


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (NULL, or NaN in floating columns) per table and column,
    one aggregation pass per table."""
    frames = []
    for t in INPUT_TABLES:
        df = read_table(spark, root, t)
        cols = [(f.name, f.dataType) for f in SCHEMAS[t].fields]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[_missing(c, k).alias(f"m_{i}") for i, (c, k) in enumerate(cols)])
        long = agg.select(F.lit(t).alias("table_name"), F.col("_rows").alias("row_count"),
                          F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                       F.col(f"m_{i}").alias("missing"))
                                              for i, (c, _) in enumerate(cols)])).alias("_c"))
        frames.append(long.select("table_name", "_c.column_name", "row_count", "_c.missing"))
    out = _union(frames)
    return out.withColumn("table_missing", F.sum("missing").over(Window.partitionBy("table_name")))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that are NULL or repeated, with their row count and the
    number of distinct full rows among them.

    Keys are counted first, on their column alone; full rows are then read for
    the repeated ones only, and those of unique keys are never shuffled while
    the repeated keys are few enough to be sent to every task."""
    frames = []
    for t, key in PRIMARY_KEYS.items():
        rows = read_table(spark, root, t).select(F.expr(key).alias("key_value"), F.struct("*").alias("_row"))
        repeated = checkpointed(rows.groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count"))
                                .filter(F.col("key_value").isNull() | (F.col("row_count") > 1)))
        keys = repeated.select(F.col("key_value").alias("_key"), "row_count")
        if keys.count() <= BROADCAST_KEYS:
            keys = F.broadcast(keys)
        g = (rows.join(keys, F.col("key_value").eqNullSafe(F.col("_key")))
             .groupBy("key_value", "row_count").agg(F.count_distinct("_row").alias("distinct_rows")))
        frames.append(g.select(F.lit(t).alias("table_name"), "key_value", "row_count", "distinct_rows"))
    return _union(frames)


def load_customer_tables(spark: SparkSession, root: str, out: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Load shoppers and purchase_log (stored as Parquet or headered CSV,
    see ``fmt``) into typed, deduplicated tables, quarantine purchases with
    a missing or unknown customer, and count rows per outcome.  Tables are
    overwritten, so reruns give the same state."""
    out = out or output_dir(spark, dataset_tag(root), "loaded")
    raw_shoppers = read_input(spark, root, "shoppers", fmt)
    raw_log = read_input(spark, root, "purchase_log", fmt)
    distinct_customers(raw_shoppers).write.mode("overwrite").parquet(f"{out}/shoppers")
    shoppers = spark.read.schema(SCHEMAS["shoppers"]).parquet(f"{out}/shoppers")
    known = shoppers.select("customer_id", F.lit(True).alias("_known"))
    current = current_versions(raw_log).join(known, "customer_id", "left")
    reason = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("_known").isNull(), "orphan_customer"))
    staged = current.withColumn("reason", reason).select(*raw_log.columns, "reason")
    staged.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/_staged")
    stage = spark.read.schema(staged.schema).parquet(f"{out}/_staged")  # it may have no files
    (stage.filter(F.col("reason").isNull()).select(*raw_log.columns)
     .write.mode("overwrite").parquet(f"{out}/purchases"))
    (stage.filter(F.col("reason").isNotNull()).select(*raw_log.columns, "reason")
     .write.mode("overwrite").parquet(f"{out}/purchase_quarantine"))
    purchases_t = spark.read.schema(raw_log.schema).parquet(f"{out}/purchases")
    quarantine_t = spark.read.schema(staged.schema).parquet(f"{out}/purchase_quarantine")

    def count_of(df):
        return df.select(F.count(F.lit(1))).scalar()

    s_read, s_loaded = count_of(raw_shoppers), count_of(shoppers)
    p_read, p_loaded, p_quar = count_of(raw_log), count_of(purchases_t), count_of(quarantine_t)
    one = spark.range(1)
    rows = [("shoppers", "read", s_read), ("shoppers", "loaded", s_loaded),
            ("shoppers", "superseded", s_read - s_loaded),
            ("purchase_log", "read", p_read), ("purchase_log", "loaded", p_loaded),
            ("purchase_log", "superseded", p_read - p_loaded - p_quar),
            ("purchase_log", "quarantined", p_quar)]
    return _union([one.select(F.lit(t).alias("table_name"), F.lit(o).alias("outcome"),
                              c.cast("long").alias("row_count")) for t, o, c in rows])


def assign_invoice_line_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice line with a dense key 1..n in the order of all its
    columns (NULL first), from the distributed rank."""
    lines = read_table(spark, root, "invoice_lines")
    order = [F.col(c).asc_nulls_first() for c in INVOICE_LINE_ORDER]
    numbered, _ = positions(lines, order)
    return numbered.select((F.col(POS_START) + 1).alias("line_id"), *lines.columns)


def write_purchase_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write current purchases partitioned by month (yyyy-MM) and clustered
    by customer_id inside each month, then read the table back.

    Range partitioning on (month, customer) spreads a large month over many
    writers while keeping each file's customers contiguous, so a month
    filter prunes to that month's folder and a customer lookup reads few row
    groups."""
    out = out or output_dir(spark, dataset_tag(root), "purchase_layout")
    current = current_versions(read_table(spark, root, "purchase_log"))
    write_layout(current.withColumn("purchase_month", F.date_format("transaction_date", "yyyy-MM")),
                 out, partition_by=["purchase_month"], cluster_by=["customer_id"])
    schema = T.StructType(SCHEMAS["purchase_log"].fields + [T.StructField("purchase_month", T.StringType())])
    return spark.read.schema(schema).parquet(out)

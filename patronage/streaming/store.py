"""A partitioned Parquet table that micro-batches merge into.

Each merge rewrites only the partitions a batch touches (dynamic partition
overwrite), so the cost of a batch follows the data it changes, not the
size of the table.  A merge is a function of (table, batch) that is
idempotent, so replaying a batch after a failure, as Structured Streaming
does from its checkpoint, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import checkpointed

# False in the one marker row that every rewritten partition holds.  It makes
# an overwrite reach partitions that keep no row, so nothing has to be deleted.
_LIVE = "_live"


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows before its first write."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class PartitionedStore:
    """Parquet table at ``path`` with ``schema``, partitioned by ``part_col``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part_col: str):
        self.spark, self.path, self.schema, self.part_col = spark, path, schema, part_col

    def read(self) -> DataFrame:
        stored = T.StructType([T.StructField(_LIVE, T.BooleanType()), *self.schema.fields])
        return read_if_exists(self.spark, self.path, stored).filter(_LIVE).select(*self.schema.names)

    def replace_partitions(self, rows: DataFrame, values: list) -> None:
        """Make the partitions ``values`` hold exactly ``rows``, which lie in
        them.  ``rows`` is materialised first, since it is usually computed
        from this table, and arranged by partition, so files do not multiply
        with tasks; Spark splits a partition that is large."""
        rows = checkpointed(rows.select(*self.schema.names)).withColumn(_LIVE, F.lit(True))
        markers = self.spark.createDataFrame([(v,) for v in values],
                                             T.StructType([self.schema[self.part_col]]))
        (rows.unionByName(markers.withColumn(_LIVE, F.lit(False)), allowMissingColumns=True)
         .hint("rebalance", self.part_col)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.part_col).parquet(self.path))


def partition_values(df: DataFrame, col: str) -> list:
    """Distinct partition values of a batch (bounded by the partitioning,
    e.g. days), brought to the driver to prune the table scan."""
    return [r[0] for r in df.select(col).distinct().collect()]


def in_partitions(col: str, values: list):
    """True for rows of the partitions ``values``, the NULL one included."""
    named = F.col(col).isin([v for v in values if v is not None])
    return named | F.col(col).isNull() if None in values else named

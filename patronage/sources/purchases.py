"""Clean views of the canonical customer and purchase tables.

``purchase_log`` is delivered with redelivered copies and later corrections of
a transaction; the current version of a transaction is the row with the
latest ``loaded_at``.  ``shoppers`` repeats some rows verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.sources.tables import read_table


def current_versions(log: DataFrame, key: str = "transaction_id",
                     version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in (key, version) are exact copies, so the tie is harmless.
    Planned as one shuffle on the key plus a per-key top-1 (Spark inserts a
    partial group limit before the exchange), which stays balanced because a
    transaction id is never hot.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (log.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def distinct_customers(shoppers: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per customer; repeated customer rows are exact copies."""
    return shoppers.dropDuplicates([key])


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every transaction, all statuses, null customers kept."""
    return current_versions(read_table(spark, root, "purchase_log"))


def customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension, one row per customer_id."""
    return distinct_customers(read_table(spark, root, "shoppers"))

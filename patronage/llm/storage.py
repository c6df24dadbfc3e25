"""Intermediate tables of the corpus operators, in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import checkpoint_dir

# Ids (8 bytes each) that may be sent to every executor at once.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, *folders: str) -> DataFrame:
    """Writes ``df`` as Parquet in the session's checkpoint folder and reads it
    back: a fixed copy with pruned reads that survives lost executors.  Columns
    named in ``folders`` divide it, so that a filter on them reads a part."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(ids: DataFrame) -> DataFrame:
    """Marks a table of ids for a broadcast join if a count proves it small;
    a larger one is joined by a shuffle."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids

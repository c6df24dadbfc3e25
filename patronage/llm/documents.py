"""Unique ids for documents, which operators that join on ``doc_id`` need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import stored


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Documents with a unique ``doc_id`` that is not null.

    Repeated rows become one.  No text is lost: where an id stands for several
    texts, one of them keeps it, and the others, like texts with a null id, get
    a negative id made from the text's hash.  Only ids and hashes are read to
    find such rows; where there are none, ``docs`` comes back as it is.
    """
    text_hash = F.xxhash64("text")
    ids = docs.select("doc_id", text_hash.alias("hash")).groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min("hash").alias("holder"))
    repeated = stored(ids.filter("n > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("id"), "holder"))
    if repeated.isEmpty():
        return docs
    # The columns of docs stay inside one value, so their names clash with none.
    rows = docs.select(F.col("doc_id").alias("id"), text_hash.alias("hash"), F.struct(*docs.columns).alias("row"))
    same = F.col("rows.id").eqNullSafe(F.col("repeated.id"))
    made = -1 - F.shiftrightunsigned("hash", 1)
    again = (rows.alias("rows").join(repeated.alias("repeated"), same)
             .select(F.when(F.col("rows.id").isNotNull() & (F.col("hash") == F.col("holder")), F.col("rows.id"))
                     .otherwise(made).alias("id"), "row")
             .groupBy("id").agg(F.min("row").alias("row"))
             .select(*[F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id") if c == "doc_id" else F.col("row")[c].alias(c)
                       for c in docs.columns]))
    rest = rows.alias("rows").join(repeated.alias("repeated"), same, "left_anti").select("row.*")
    return rest.unionByName(again)

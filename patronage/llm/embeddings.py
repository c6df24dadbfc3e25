"""Exact top-k search by inner product with MaxScore pruning.

Each component of a vector is a term, positive and negative values apart, whose
postings are the rows of a shard with such a value.  Per query, terms are
ordered by the most they can add.  While the weakest terms together cannot
reach the k-th best score known so far, they are non-essential: only the
essential terms' postings are traversed, and the others are looked up for rows
that can still compete.  Shards' results are merged by a running top k.

Shards and query blocks have fixed sizes, so a task's memory does not grow with
the tables; their number does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_ROWS = 8192, 1024


def _matrix(rows) -> np.ndarray:
    return np.array(rows, np.int64)


class Shard:
    """Postings of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)  # ties go to the smaller id
        self.ids, self.vectors = ids[order], vectors[order]
        self.rows, self.values, self.most = [], [], []
        for column in self.vectors.T:
            for sign in (1, -1):
                rows = np.flatnonzero(column * sign > 0)
                self.rows.append(rows)
                self.values.append(column[rows])
                self.most.append(np.abs(column[rows]).max(initial=0))
        self.most = np.array(self.most)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own``."""
        others = self.ids != own
        seeds = np.flatnonzero(others[:4 * k + 1])
        if not len(seeds):
            return self.ids[:0], self.ids[:0]
        scores = self.vectors[seeds] @ query
        floor = np.sort(scores)[-k] if len(seeds) >= k else -np.inf
        weight = np.repeat(query, 2)
        gain = np.where(np.arange(len(weight)) % 2 == 0, weight, -weight)  # sign of what a term adds
        terms = np.flatnonzero((gain > 0) & (self.most > 0))
        bound = gain[terms] * self.most[terms]
        order = np.argsort(bound)
        terms, reach = terms[order], np.cumsum(bound[order])
        split = np.searchsorted(reach, floor, "left")  # terms[:split] cannot reach the floor
        partial = np.zeros(len(self.ids), np.int64)
        touched = np.full(len(self.ids), floor <= 0)
        for t in terms[split:]:
            partial[self.rows[t]] += weight[t] * self.values[t]
            touched[self.rows[t]] = True
        rest = reach[split - 1] if split else 0
        rows = np.flatnonzero(touched & others & (partial + rest >= floor))
        scores = self.vectors[rows] @ query
        best = np.lexsort((rows, -scores))[:k]
        return self.ids[rows[best]], scores[best]

    def search_exactly(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``search``, for values whose sums may pass 64 bits: postings say
        nothing useful about them, so every row is scored with Python's numbers."""
        rows = np.flatnonzero(self.ids != own)
        scores = self.vectors[rows].astype(object) @ query.astype(object)
        best = sorted(range(len(rows)), key=lambda i: (-scores[i], i))[:k]
        return self.ids[rows[best]], np.array([min(max(scores[i], -2 ** 63), 2 ** 63 - 1) for i in best], np.int64)


def _search(k):
    def run(batches):
        for batch in batches:
            for ids, vectors, own, queries in zip(*(batch.column(i) for i in range(4))):
                shard = Shard(_matrix(ids.as_py()), _matrix(vectors.as_py()))
                largest = float(np.abs(shard.vectors.astype(float)).max()) * shard.vectors.shape[1]
                out = {"query_id": [], "vec_id": [], "score": []}
                for q, query in zip(own.as_py(), _matrix(queries.as_py())):
                    fits = largest * np.abs(query.astype(float)).max() < 2 ** 62
                    found, scores = (shard.search if fits else shard.search_exactly)(q, query, k)
                    out["query_id"] += [q] * len(found)
                    out["vec_id"] += found.tolist()
                    out["score"] += scores.tolist()
                yield pa.RecordBatch.from_pydict({n: pa.array(v, pa.int64()) for n, v in out.items()})
    return run


def _packed(vectors: DataFrame, rows: int, ids: str, body: str) -> DataFrame:
    """Vectors in blocks of about ``rows``."""
    blocks = max(1, -(-vectors.count() // rows))
    return (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
            .select(F.col("block"), F.col("rows.id").alias(ids), F.col("rows.vector").alias(body)))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors(id, vector)`` with the highest inner product
    for each row of ``queries(id, vector)``, but for the row of the same id.

    Vectors are arrays of whole numbers.  Rows with a null id, an empty vector or
    another length than most vectors take no part.  Scores beyond 64 bits are
    given as the nearest number of 64 bits.  Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller id, and a table with fewer rows
    gives them all.  Of rows that repeat an id, the smallest vector counts.
    """
    vectors, queries = (t.filter("id IS NOT NULL AND size(vector) > 0") for t in (vectors, queries))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    alike = F.size("vector") == (lengths["length"] if lengths else 0)
    single = lambda t: t.filter(alike).groupBy("id").agg(F.min("vector").alias("vector"))
    shards = _packed(single(vectors), SHARD_ROWS, "ids", "vectors")
    blocks = _packed(single(queries), BLOCK_ROWS, "own", "queries")
    n = blocks.count()
    work = (shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))))
            .join(blocks.withColumn("block", F.col("block").cast("int")), "block")
            .repartition("block", F.xxhash64(F.element_at("ids", 1))))
    found = work.select("ids", "vectors", "own", "queries").mapInArrow(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``(id, vector)`` of whole numbers from ``(vec_id, embedding)``.  Rows
    whose vector is null or holds a null, infinite or undefined value go."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (rows.filter(F.col("embedding").isNotNull() & F.forall("embedding", good))
            .select(F.col("vec_id").alias("id"), F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = quantised(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_inner_products(vectors, vectors.filter("id % 50 = 0"), 5)

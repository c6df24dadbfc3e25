"""Top-k search against all inner products."""

import random

import numpy as np
from pyspark.sql import functions as F

from patronage.llm import embeddings


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 60)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 7)
    rng = random.Random(1)
    rows = {i: [float(rng.randrange(-3, 4)) for _ in range(6)] for i in range(300)}
    for i in range(40):
        rows[i] = rows[0]  # ties
    rows[300] = [0.0] * 6
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6)]
    df = spark.createDataFrame(list(rows.items()) + odd, "vec_id long, embedding array<float>").withColumn("id", F.lit(0))
    vectors = embeddings.quantised(df, 1)
    got = {}
    for r in embeddings.top_inner_products(vectors, vectors.filter("id % 10 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in rows if i % 10 == 0}
    for q, found in got.items():
        scores = sorted((-sum(int(a * b) for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)
        assert sorted(found) == [(r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
    # Rows without an id, of another length, and with sums beyond 64 bits.
    wide = spark.createDataFrame([(None, [1.0]), (1, []), (2, [1.0, 1.0]), (3, [1e18, 5.0]), (4, [-1e18, 5.0]), (5, [3.0, 2.0]), (6, [9.0])],
                                 "vec_id long, embedding array<float>")
    wide = embeddings.quantised(wide, 1)
    found = embeddings.top_inner_products(wide, wide.filter("id = 3"), 5).orderBy("rank").collect()
    near = int(np.float32(1e18))
    assert [(r.vec_id, r.score) for r in found] == [(5, 3 * near + 10), (2, near + 5), (4, -2 ** 63)]
    few = vectors.filter("id < 3")
    assert embeddings.top_inner_products(few, few, 5).count() == 6
    assert embeddings.top_inner_products(few.limit(0), few.limit(0), 5).count() == 0

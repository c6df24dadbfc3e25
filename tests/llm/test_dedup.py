"""Substring deduplication against a count of all windows in plain Python."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from patronage.llm import dedup
from patronage.llm.dedup import remove_repeats


def expected(texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    count = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    out = {}
    for key, w in words.items():
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        out[key] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


def test_equals_a_count_of_all_windows(spark):
    rng = random.Random(5)
    some = lambda n: [rng.choice("abcdé") + str(rng.randrange(400)) for _ in range(n)]
    shared, long = some(60), some(34)
    texts = {0: None, 1: "", 2: " ".join(shared), 3: "\t\n" + " ".join(shared[:35]) + " x", 4: "a " * 80,
             5: " ".join(long), 6: " ".join(long), 7: "b " * 34, 8: " ".join(shared[:34] + ["other"])}
    for i in range(10, 60):
        a, b = sorted(rng.sample(range(61), 2))
        texts[i] = rng.choice([" ", "\n"]).join(some(rng.randrange(50)) + shared[a:b] + some(rng.randrange(90)))
    texts[70] = " ".join(some(9000))
    texts[71] = texts[12] + " " + texts[12]
    docs = (spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
            .withColumn("runs", F.lit(1)))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()}
    assert got == expected(texts)
    assert remove_repeats(docs.limit(0)).count() == 0
    # Repeated rows are one document, and a text without an id stays.
    own = " ".join(some(50))
    odd = spark.createDataFrame([(1, own), (1, own), (None, "x"), (None, "x")], "doc_id long, text string")
    assert sorted((r.n_removed, r.kept) for r in remove_repeats(odd).collect()) == [(0, own), (0, "x")]


def test_no_task_holds_a_large_bucket(spark, monkeypatch):
    rng = random.Random(7)
    some = lambda n: [rng.choice("abcd") + str(rng.randrange(4000)) for _ in range(n)]
    shared = some(50)
    texts = {i: " ".join(some(40) + shared + some(40)) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(dedup, "LARGE", 100)
    count, check = dedup._count, dedup.LARGE

    def bounded(batches):
        held = {}
        for marked in count(batches):
            for bucket in marked.column(0).to_pylist():
                held[bucket] = held.get(bucket, 0) + 1
            assert max(held.values()) <= check
            yield marked

    monkeypatch.setattr(dedup, "_count", bounded)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()}
    assert got == expected(texts)


def test_equal_windows_share_a_bucket_in_very_long_texts():
    hashes = np.random.default_rng(3).integers(1, 1 << 63, (1 << 24) + 3000, dtype=np.uint64)
    hashes[-1000:] = hashes[:1000]
    low = dedup._minimisers(SimpleNamespace(hashes=hashes))
    assert len(low) == len(hashes) - dedup.WINDOW + 1
    n = 1000 - dedup.WINDOW + 1
    assert (low[:n] >> np.uint64(24) == low[-n:] >> np.uint64(24)).all()

"""Periodic runs against a scan of every lag in plain Python."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from patronage.llm.periodic_runs import find_runs, periodic_runs, run_digests


def expected(words):
    n, out = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                out.setdefault((i, j + q), q)
            i = j
    return sorted(((a, b - a, q) for (a, b), q in out.items()), key=lambda r: (r[0], r[2]))


def test_equals_a_scan_of_every_lag():
    rng = random.Random(1)
    cases = [[0] * 11, [0] * 12, [0, 1] * 6, list(range(6)) * 2, list(range(20)) * 2 + [7]]
    fibonacci, mirrored = ([0], [0, 1]), [0]
    while len(mirrored) < 200:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
        mirrored = mirrored + [1 - x for x in mirrored]
    cases += [fibonacci[1][:150], mirrored]
    for _ in range(1500):
        letters, words = rng.choice([1, 2, 2, 3, 5, 50]), []
        while len(words) < rng.randrange(150):
            part = [rng.randrange(letters) for _ in range(rng.randrange(1, 30))]
            words += (part * 9)[:rng.randrange(1, 5 * len(part) + 1)]
        cases.append(words)
    for words in cases:
        assert find_runs(np.array(words, np.int64)) == expected(words), words


def test_long_loops_take_little_time():
    assert find_runs(np.zeros(400_000, np.int64)) == [(0, 400_000, 1)]
    tiled = np.tile(np.random.default_rng(2).integers(0, 3, 5000), 40)
    assert (0, 200_000, 5000) in find_runs(tiled)


def test_odd_rows_and_digests(spark):
    loop = "a b\tc\n" * 5
    texts = [(1, None), (2, ""), (3, " \t"), (4, loop + "d"), (4, loop + "d"), (None, "x " * 12), (5, "é " * 11),
             (6, "y " * 12 + "z " * 12)]
    docs = (spark.createDataFrame(texts, "doc_id long, text string")
            .withColumn("runs", F.lit(1)).withColumn("collapsed", F.lit("x")))
    found = periodic_runs(docs)
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    assert got == [(0, 12, [(0, 12, 1)], "x"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""),
                   (4, 16, [(0, 15, 3)], "a b c d"), (4, 16, [(0, 15, 3)], "a b c d"), (5, 11, [], " ".join("é" * 11)),
                   (6, 24, [(0, 12, 1), (12, 12, 1)], "y z")]
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    rows = {r.doc_id: tuple(r)[1:] for r in run_digests(found).collect()}
    assert rows[6] == (2, 0, 12, 1, 12000, sha("0,12,1\n12,12,1\n"), sha("y z"))
    assert rows[4] == (1, 0, 15, 3, 5000, sha("0,15,3\n"), sha("a b c d"))
    assert rows[1] == (0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs(docs.limit(0)).count() == 0

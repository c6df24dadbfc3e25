"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from patronage.llm import collocations as module
from patronage.llm.collocations import collocations, cut_score, frequent_phrases


def plain_counts(rows, longest):
    count = {}
    for lang, text in rows:
        own = count.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            own[()] += len(words)
            for size in range(1, longest + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return count


def expected(rows, least, longest, share, top):
    out = []
    for lang, f in plain_counts(rows, longest).items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in found.items()):
                continue
            cuts = [(1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], score))
        for rank, (_, a, p, left, right, score) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, f[()], score))
    return sorted(out)


def some_rows():
    rng = random.Random(4)
    fixed = ["New york city", "as far as I know", "über Ærø\tä", "ab ab ab ab ab ab"]
    word = lambda: rng.choice(fixed) if rng.random() < .3 else rng.choice("abcdefgh") * rng.randrange(1, 3)
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(word() + rng.choice([" ", " ", "  ", ", ", "\n", "\t", ".", "\x0b"])
                                                          for _ in range(rng.randrange(60)))) for _ in range(250)]
    return rows + [("en", None), ("en", ""), ("fr", None), ("nl", ",;  \n"), rows[0], rows[0]]


def test_equals_plain_counts(spark):
    rows = some_rows()
    docs = (spark.createDataFrame(rows, "lang string, text string").repartition(3)
            .withColumn("shard", F.lit("x")).withColumn("n", F.lit(1)))
    for args in ((12, 5, 100, 2000), (5, 3, 80, 7)):
        got = sorted(tuple(r) for r in collocations(docs, *args).collect())
        assert got == expected(rows, *args)
    assert collocations(docs.limit(0)).count() == 0


def test_counts_are_exact_where_the_filter_is_full(spark, monkeypatch):
    monkeypatch.setattr(module, "MOST_SLOTS", 1 << 10)
    rng = random.Random(9)
    rows = [("en", " ".join(f"{rng.choice('abc')}{min(rng.randrange(3000), rng.randrange(3000), rng.randrange(3000))}"
                             for _ in range(300)))
            for _ in range(60)] + [("en", f"{w} " * 7) for w in ("x", "y", "z") for _ in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    got = {tuple(r.phrase.split()): r.n for r in frequent_phrases(docs, 12, 5).collect()}
    assert got == {p: n for p, n in plain_counts(rows, 5)["en"].items() if n >= 12}


def test_scores_beyond_64_bits(spark):
    a, n, left, right = 7_000_000_000, 900_000_000_000_000, 70_000_000_001, 90_000_000_007
    row = spark.range(1).select(*[F.lit(x).cast("long").alias(c) for c, x in zip("anlr", (a, n, left, right))])
    assert row.select(cut_score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))).first()[0] == 1000 * a * n // (left * right)


def test_phrases_known_too_early_start_with_their_parts():
    """In a filter where all but one word are marked at step 2 by others."""
    langs, data = pa.array(["en"]), np.frombuffer(b"x x x x", np.uint8)
    words = module._Words(langs, data, np.array([0, len(data)]))
    slots = np.full(1 << 12, 2, np.uint8)
    slots[[int(s[0]) for s in module._slots(words.hashes, len(slots))]] = 5
    start = {size: {r["start"] for b in module._block_counts(langs, words, 5, 3, 4, slots) for r in b.to_pylist() if r["size"] == size}
             for size in (2, 3, 4)}
    assert start == {2: {5}, 3: {5}, 4: {5}}


def test_small_tables_take_few_jobs(spark):
    """The number of shuffle partitions does not multiply the jobs of each step."""
    docs = spark.createDataFrame([("en", "one two three four five six. " * 3)] * 40, "lang string, text string")
    names = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    spark.sparkContext.setJobGroup("steps", "steps")
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        assert {r.phrase: r.n for r in frequent_phrases(docs).collect()}["one two three four five"] == 120
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("steps"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert 0 < jobs < 200

"""Near-duplicate groups against all pairs compared in plain Python."""

import random

from pyspark.sql import functions as F

from patronage.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(texts)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(900))
    base = [word() for _ in range(120)]
    texts = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "One  TWO", 5: "one two three four five", 6: "É x", 7: "é x"}
    for i in range(10, 150):  # a chain of edits and far copies of one text
        text = list(base)
        for _ in range(rng.choice([0, 1, 2, 4, 9])):
            text[rng.randrange(len(text))] = word()
        texts[i] = " ".join(text)
        if rng.random() < 0.2:
            base = text
    for i in range(150, 200):
        texts[i] = " ".join(word() for _ in range(rng.choice([3, 30, 3000])))
    texts[300] = texts[199].upper()
    docs = (spark.createDataFrame(list(texts.items()), "doc_id long, text string")
            .repartition(5).withColumn("rep", F.lit(1)).withColumn("root", F.lit("x")))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == expected(texts)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_common_passages_and_late_links(spark, monkeypatch):
    """Many texts around one passage, some above the threshold; few pivots at
    a time, so that pairs stay open for several rounds."""
    monkeypatch.setattr("patronage.llm.near_duplicates.PIVOTS", 3)
    rng = random.Random(5)
    word = lambda: "w" + str(rng.randrange(10 ** 6))
    passage = [word() for _ in range(100)]
    texts = {i: " ".join(passage + [word() for _ in range(rng.choice([8, 14, 16, 18, 22, 30]))]) for i in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == expected(texts)

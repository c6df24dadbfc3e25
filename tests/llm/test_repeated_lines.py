"""Line deduplication against counts in plain Python."""

import random

from pyspark.sql import functions as F

from patronage.llm import repeated_lines
from patronage.llm.repeated_lines import drop_repeated_lines

WHITE = " \t\n\r\x0b\x0c"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(rows, documents, keep_first=False):
    places = {}
    for doc_id, text in rows:
        for k in {key(x) for x in (text or "").split("\n")} - {""}:
            at = [key(x) for x in (text or "").split("\n")].index(k)
            places.setdefault(k, []).append((doc_id is not None, doc_id or 0, at))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for i, x in enumerate(lines) if len(places.get(key(x), ())) < documents
                or keep_first and min(places[key(x)]) == (doc_id is not None, doc_id or 0, i)]
        out.append((doc_id or 0, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def some_rows():
    rng = random.Random(3)
    line = lambda: rng.choice(["", " ", "\t"]) + rng.choice("aAbÉé ") * rng.randrange(1, 5) + rng.choice(["", "\r", " "])
    rows = [(i, "\n".join([line() for _ in range(rng.randrange(9))] + [f"own {i}"] * rng.randrange(2))) for i in range(150)]
    return rows + [(200, None), (201, ""), (202, "\n\n"), (None, "a\nown null"), (3, "aa\nbb"), (3, "aa\nbb"), (204, "x" * 90_000)]


def stripped(docs, *args):
    return sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.kept) for r in drop_repeated_lines(docs, *args).collect())


def test_equals_plain_counts(spark):
    rows = some_rows()
    docs = (spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
            .withColumn("keys", F.lit(1)).withColumn("first", F.lit("x")))
    assert stripped(docs, 10) == expected(rows, 10)
    assert stripped(docs, 2) == expected(rows, 2)
    assert stripped(docs, 2, True) == expected(rows, 2, True)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_many_repeated_lines_and_full_filters(spark, monkeypatch):
    rows = some_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    monkeypatch.setattr(repeated_lines, "SENT_KEYS", 4)
    monkeypatch.setattr(repeated_lines, "SLICE", 16)
    monkeypatch.setattr(repeated_lines, "MOST_BITS", 64)
    assert stripped(docs, 3) == expected(rows, 3)
    assert stripped(docs, 3, True) == expected(rows, 3, True)


def test_lines_of_one_document_are_not_counted_again(spark, monkeypatch):
    counted = []
    rows = [(i, f"shared\nown {i}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    keep = repeated_lines.stored
    monkeypatch.setattr(repeated_lines, "stored", lambda df: counted.append(keep(df)) or counted[-1])
    repeated, _ = repeated_lines.repeated_lines(docs, 1)  # every key that passed the filters
    assert 1 <= repeated.count() < 100
    assert counted[0].count() > 500

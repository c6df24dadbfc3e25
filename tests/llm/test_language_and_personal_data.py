"""Language identification on held-out texts; personal data against plain searches."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from patronage.llm import language
from patronage.llm import personal_data as pii
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.01"), "documents.parquet"))
    odd = docs.sparkSession.createDataFrame([(-1, None), (-2, ""), (-3, "12 ...")], "doc_id long, text string")
    network = language.fit(docs.filter(~language.held_out()))
    found = language.identify(docs.select("doc_id", "text").union(odd), network)
    rows = found.join(docs.select("doc_id", "lang"), "doc_id", "left").filter(language.held_out() | F.expr("doc_id < 0")).collect()
    assert [(r.lang_pred, r.score) for r in rows if r.doc_id < 0] == [("und", 0.0)] * 3
    right = [r.lang_pred == r.lang for r in rows if r.doc_id >= 0 and r.lang]
    assert sum(right) / len(right) > 0.95
    assert language.fit(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs.limit(5), None).collect()} == {"und"}


def searched(text):
    """All exact spans by searching the whole text with each pattern."""
    return sorted((m.start(), m.end(), kind) for kind, p in pii.PATTERNS.items()
                  for m in p.finditer(text) if pii.valid(kind, m[0]))


def test_exact_spans_equal_whole_searches():
    rng = random.Random(6)
    # Made-up fragments of addresses and numbers, joined at random.
    parts = ["a.b@c.de", "@", "x@y", ".com", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.1", "999.1.1.1.2",
             " ", " ", "é", "-", "+", "(", "1", "22", "a", "\n", "4111-1111", "a@b.c@d.e", "%"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert sorted((s, e, k) for s, e, k, good in pii.matches(text) if good) == searched(text), repr(text)


def test_redaction(spark):
    # Made-up address, number and look-alikes.
    texts = ["mail joe.doe@example.com now", None, "", "no data, 12 words", "call +1 (456) 555-2186 or 10.1.2.3", "4111111111111112"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS found")
    got = {r.doc_id: r.redacted for r in pii.find(docs).collect()}
    assert [got[i] for i in range(6)] == ["mail [EMAIL] now", None, "", texts[3], "call [PHONE] or [IP]", texts[5]]
    assert [r.redacted for r in pii.find(docs, pii.fit(docs)).orderBy("doc_id").collect()] == [got[i] for i in range(6)]
    stored = spark.read.parquet(os.path.join(data_root("sf0.01"), "documents.parquet"))
    exact = pii.find(stored, pii.fit(stored)).join(stored, "doc_id").select("text", "found").limit(300).collect()
    for r in exact:
        assert sorted((s.start, s.end, s.kind) for s in r.found if s.exact) == searched(r.text)


def test_added_spans_without_enough_to_learn_from(spark):
    # Made-up addresses; the second table has good spans only, the third failed ones only.
    odd = "write to jane [at] example.com today"
    for texts in ([odd], [odd] + [f"mail u{i}@example.com" for i in range(60)], [odd] + [f"{i} 4111111111111112" for i in range(60)]):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = pii.find(docs, pii.fit(docs)).filter("doc_id = 0").first().redacted
        assert got == "write to [EMAIL] today"


def test_candidates_reach_the_trees(spark):
    # Made-up addresses and numbers.
    for text, span, kind in [("jane at example dot com", "jane at example dot com", "email"), ("x 5551234567", "5551234567", "phone"),
                             ("555 1234567", "555 1234567", "phone"), ("4111.1111.1111.1111", "4111.1111.1111.1111", "card"),
                             ("at 10[.]0[.]0[.]1", "10[.]0[.]0[.]1", "ip"), ("12 555 1234567", "555 1234567", "phone")]:
        assert (span, kind) in {(text[s:e], k) for s, e, k, _ in pii.candidates(text)}
    docs = spark.createDataFrame([(1, "reach me: jane at example dot com. Thanks"), (2, "we met at noon. Then we left")], "doc_id long, text string")
    assert [r.redacted for r in pii.find(docs, pii.fit(docs)).orderBy("doc_id").collect()] == ["reach me: [EMAIL]. Thanks", "we met at noon. Then we left"]


def test_a_rare_language_is_learned(spark):
    rng = random.Random(8)
    # Made-up words; one in 4,000 labelled texts is of the rare language.
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, text("abcdefg"), "common") for i in range(20000)] + [(20000 + i, text("qvwxyzk"), "rare") for i in range(5)]
    network = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(i, text("qvwxyzk")) for i in range(20)], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(new, network).collect()} == {"rare"}


def test_long_texts_take_time_in_proportion():
    """A search that starts anew at each sign of a run would take hours here."""
    model = pii.fit_examples()
    lines = "\n".join(f"{i % 200}.1.2.{i % 255} GET" for i in range(20_000))
    for text, n in (("1" * 300_000, 0), ("a" * 300_000 + "@ ", 0), ("a@" * 50_000, 0), (lines, 20_000)):
        begin = time.process_time()
        assert len(pii.all_spans([text], model)[0]) == n
        assert time.process_time() - begin < 30


def test_a_whole_host_is_redacted():
    text = "write to jane [at] mail.one.two.three.four.example.com today"  # made up
    start = text.index("jane")
    assert (start, text.index(" today"), "email", False) in pii.candidates(text)


def test_every_labelled_document_sets_the_lowest_score(spark):
    """One low score among 5,000 counts, wherever its document lies in any order."""
    docs = spark.range(5000).selectExpr("id AS doc_id", "'text' AS text", "'en' AS lang")
    last = docs.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    found = docs.select("doc_id", F.lit("en").alias("lang_pred"), F.when(F.col("doc_id") == last, 0.51).otherwise(0.9).alias("score"))
    assert language.lowest_score(docs, found) == pytest.approx(0.51 * 5000 / (5000 + language.CALIBRATION))


def test_every_span_counts(spark, monkeypatch):
    """All 3,000 failed numbers of a table reach the trees, not some of them."""
    texts = [(i, f"{'x' * (i % 3)} {4111111111111112 + 10 * i}") for i in range(3000)]  # made-up numbers
    seen, grow = [], pii.grow
    monkeypatch.setattr(pii, "grow", lambda rows, *a, **k: seen.append(rows.filter("kind = 'card'").agg(F.sum("weight")).first()[0]) or grow(rows, *a, **k))
    monkeypatch.setattr(pii, "SHARE", 1e9)
    pii.fit(spark.createDataFrame(texts, "doc_id long, text string"))
    assert seen == [3000]

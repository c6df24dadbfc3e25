"""Stages of corpus preparation on unusual documents."""

import os

import corpus_pipeline
from tests.conftest import data_root

COLUMNS = "doc_id long, text string, lang string"


def test_unlabelled_texts_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слово", None), (3, "12 ...", None), (4, None, None)], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_repeated_rows_and_null_ids_keep_their_text(spark):
    text = lambda word: " ".join(f"{word}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(1, text("one"), "en")] * 3 + [(2, text("two"), "en"), (2, text("other"), "en"), (3, text("three"), "en")]
    docs = (spark.createDataFrame(rows + [(None, text("four"), None)] * 2 + [(None, text("five"), "en")], COLUMNS)
            .selectExpr("*", "1 AS holder", "2 AS row", "3 AS id"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""))
    got = docs.collect()
    assert sorted(r.text for r in got) == sorted(map(text, ["one", "two", "other", "three", "four", "five"]))
    assert len({r.doc_id for r in got}) == 6 and {1, 2, 3} < {r.doc_id for r in got}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_debris_goes_and_clean_texts_stay(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.01"), "documents.parquet"))
    # Made-up debris with a letter, and a language that no label names.
    odd = ["### a $$$", "это русский текст о погоде и людях в большом городе"]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], COLUMNS)
    all_docs = docs.select("doc_id", "text", "lang").unionByName(more)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, all_docs, "").select("doc_id").collect()}
    assert not {-1, -2} & kept
    clean = {r.doc_id for r in docs.filter(corpus_pipeline.language.has_letter("text")).select("doc_id").collect()}
    assert len(clean - kept) <= len(clean) // 100

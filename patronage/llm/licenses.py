"""License scan by diagonal voting.

Every pair of neighbouring words of every document is joined with the places
where that pair stands in a small set of license phrases.  A match at word p of
the document and word t of the phrase votes for the diagonal p - t, where an
unbroken copy of the phrase puts all its votes.  Votes on neighbouring
diagonals are merged (a word may be missing or added), and a span counts once
it covers enough of its phrase.  Only matching pairs are shuffled.  All
expressions are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.documents import one_row_per_id
from patronage.llm.storage import stored

# Names of licenses: a span must hold the whole phrase.
NAMES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# Typical sentences of licenses and notices: most of a sentence is enough.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed "
               "under the license is distributed on an as is basis"),
    ("bsd", "redistribution and use in source and binary forms with or without modification "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under a creative commons attribution license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
]

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, SEPARATORS), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))).alias("a"),
                        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("b"))


def phrase_table(spark: SparkSession, names=NAMES, notices=NOTICES) -> DataFrame:
    """One row per neighbouring word pair of each phrase (at least two words).
    Its size is fixed by the phrase lists, not by the data."""
    rows = [(i, label, phrase, exact) for i, (label, phrase, exact) in enumerate(
        [(*n, True) for n in names] + [(*n, False) for n in notices])]
    phrases = spark.createDataFrame(rows, "phrase int, label string, body string, exact boolean")
    split = phrases.withColumn("w", words(F.col("body")))
    return (split.select("phrase", "label", "exact", (F.size("w") - 1).alias("pairs"),
                         F.posexplode(_pairs(F.col("w"))).alias("at", "pair"))
            .select("phrase", "label", "exact", "pairs", "at",
                    F.col("pair.a").alias("a"), F.col("pair.b").alias("b")))


def find_spans(docs: DataFrame, phrases: DataFrame, coverage: float = 0.7,
               max_shift: int = 2) -> DataFrame:
    """License spans of ``docs(doc_id, text)``: ``doc_id, phrase, label, exact,
    first, last`` (words from 0) and ``score``, the covered share of the phrase.

    Words are compared themselves, so no hash collision can vote.  Diagonals at
    most ``max_shift`` words apart whose spans meet are merged.
    """
    grams = (docs.select("doc_id", words(F.col("text")).alias("w"))
             .select("doc_id", F.posexplode(_pairs(F.col("w"))).alias("pos", "pair"))
             .select("doc_id", "pos", F.col("pair.a").alias("a"), F.col("pair.b").alias("b")))
    votes = (grams.join(F.broadcast(phrases), ["a", "b"])
             .withColumn("diagonal", F.col("pos") - F.col("at"))
             .groupBy("doc_id", "phrase", "label", "exact", "pairs", "diagonal")
             .agg(F.count("*").alias("votes"), F.min("pos").alias("first"),
                  (F.max("pos") + 1).alias("last")))
    votes = stored(votes)  # few rows; both kinds of phrase read them
    whole = votes.filter("exact AND votes = pairs")
    # Neighbouring diagonals of one document and phrase form one span.
    along = Window.partitionBy("doc_id", "phrase").orderBy("diagonal")
    meets = ((F.col("diagonal") - F.lag("diagonal").over(along) <= max_shift)
             & (F.col("first") - F.lag("last").over(along) <= max_shift + 1))
    merged = (votes.filter("NOT exact").withColumn("new", F.when(meets, 0).otherwise(1))
              .withColumn("span", F.sum("new").over(along))
              .groupBy("doc_id", "phrase", "label", "exact", "pairs", "span")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"),
                   F.max("last").alias("last"))
              .filter(F.col("votes") >= coverage * F.col("pairs")))
    columns = ["doc_id", "phrase", "label", "exact", "first", "last",
               F.least(F.lit(1.0), F.col("votes") / F.col("pairs")).alias("score")]
    return whole.select(columns).unionByName(merged.select(columns))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every row of ``docs(doc_id, text)``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places that hold a license's name word for word; ``labels`` adds those of
    notices, and ``score`` is the best coverage.  A null or empty text has no
    words and no label.  Repeated rows are one document, and a text with a null id
    gets a negative one.
    """
    docs = one_row_per_id(docs.select("doc_id", "text"))
    spans = find_spans(docs, phrase_table(docs.sparkSession))
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = spans.groupBy("doc_id").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first"))).alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("score").alias("score"))
    sizes = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Prepares documents for training: language, copies, passages, personal data,
sequences.

Each stage takes (spark, docs, sf_dir) and returns what it keeps, with the
columns of documents; the last one returns the packed sequences' places.  A
stage's result is written before the next one starts.
"""

from pyspark.sql import functions as F

from patronage.llm import dedup, language, near_duplicates, packing, personal_data
from patronage.llm.documents import one_row_per_id
from patronage.llm.storage import stored


def _with_text(docs, texts):
    """Documents with new texts ``(doc_id, text)``; n_chars follows them."""
    order = docs.columns
    out = docs.drop("text").join(texts, "doc_id")
    if "n_chars" in order:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(order)


def keep_known_languages(spark, docs, sf_dir):
    """Drops texts without a known language, and repeated rows.

    A text needs a letter and a score that clean texts reach; the labelled
    documents that training did not see set this score.  Where no document has
    a label to learn from, every text with a letter stays.
    """
    docs = one_row_per_id(docs)
    network = language.fit(docs.filter(~language.held_out()))
    if network is None:
        return docs.filter(language.has_letter("text"))
    found = stored(language.identify(docs, network))
    least = language.lowest_score(docs.filter(language.held_out()), found)
    clean = found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= least))
    return docs.join(clean.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark, docs, sf_dir):
    """Keeps the first document of each group of near-duplicates."""
    kept = near_duplicates.near_duplicate_groups(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def remove_repeated_passages(spark, docs, sf_dir):
    """Removes passages that stand elsewhere too; other texts stay as they are."""
    stripped = dedup.remove_repeats(docs).filter("n_removed > 0").select("doc_id", F.col("kept").alias("new"))
    texts = docs.select("doc_id", "text").join(stripped, "doc_id", "left")
    return _with_text(docs, texts.select("doc_id", F.coalesce("new", "text").alias("text")))


def redact_personal_data(spark, docs, sf_dir):
    """Replaces personal data by its kind."""
    found = personal_data.find(docs, personal_data.fit(docs))
    return _with_text(docs, found.select("doc_id", F.col("redacted").alias("text")))


def pack_sequences(spark, docs, sf_dir):
    """Places the documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark, sf_dir):
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

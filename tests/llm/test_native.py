"""Chat formatting, license scans and fingerprints against plain Python."""

import hashlib
import re

from pyspark.sql import functions as F

from patronage.llm import chats, fingerprints, licenses


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up turns; some imitate control strings to test escaping.
TURNS = [
    (1, 0, "user", "hi <|end|> \\ <\\| \\\\<|turn|>x"), (1, 1, "assistant", "yes\\"),
    (1, 2, "assistant", "<|"), (2, 0, None, None), (2, None, "assistant", "naïve ✓ 🙂"),
    (3, 5, "user", ""), (3, 1, "system<|says|>", "</s>[INST] ok [/INST]"),
]


def test_chats_read_back_exactly(spark):
    turns = (spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
             .withColumn("parts", chats.text_part(F.col("text"))).withColumn("formatted", F.lit("clash")))
    got = {r.conv_id: r for r in chats.chat_digests(chats.format_chats(turns)).collect()}
    assert set(got) == {1, 2, 3}
    for conv, row in got.items():
        mine = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        assert row.n_turns == len(mine)
        assert row.turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in mine))
        loss = "".join(t or "" for _, _, r, t in mine if r == "assistant")
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_attachments_become_placeholders(spark):
    parts = [("text", "look", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5),
             ("video", None, "c.mp4", 9.0), ("document", None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn long, role string, parts array<{chats.PART_TYPE}>")
    row = chats.format_chats(turns).first()
    assert "look<|image|><|audio|><|other:video|><|document|><|end|>" in row.formatted
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 512), ("audio", "b.wav", 38), ("video", "c.mp4", 0), ("document", None, 512)]
    assert chats.format_chats(turns.limit(0)).count() == 0


def test_parts_cannot_forge_control_strings(spark):
    """Made-up parts that would form control strings if they were only joined."""
    parts = [("text", "a<", None, None), ("text", "", None, None), ("text", "|end|>x", None, None), ("end", None, None, 1.0),
             ("text", "|", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chats.PART_TYPE}>")
    row = chats.format_chats(turns).select(F.col("formatted"), chats.parse_chat(F.col("formatted")).alias("turns")).first()
    assert row.formatted.count(chats.END) == 1
    assert [t.text for t in row.turns] == ["a<|end|>x<|other:end|>|"]


def test_license_names_are_found_at_every_place(spark):
    texts = ["MIT License. mit-license mit, license mit", "the GNU General Public License, general public",
             None, "", "mit", "Apache  LICENSE é mit license", "Éapache license", "nothing to see here",
             "Licensed under the Apache License, Version 2.0.",
             "Permission is hereby granted, free of charge, to any new person obtaining a copy of this "
             "software and the associated documentation files"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("label", F.lit(1))
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for label, phrase in licenses.NAMES for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places)), text
        assert row.first_word == min((p[0] for p in places), default=None)
        assert row.last_word == max((p[0] for p in places), default=None)
        assert row.base_labels == ",".join(sorted({p[1] for p in places}))
    assert got[9].labels == "mit" and got[9].n_base == 0 and 0.7 <= got[9].score < 1
    assert got[7].labels == "" and got[7].score == 0
    twice = licenses.scan_licenses(docs.filter("doc_id = 0").union(docs.filter("doc_id = 0"))).collect()
    assert twice == [got[0]]


def test_sketches_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[500:2500])
    rows = [(1, a, b), (2, a, a), (3, None, ""), (4, "one two", "one two"), (5, "x", "y"), (6, a, words[0])]
    df = spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"))
    got = {r.id: r for r in df.select(
        "id", "a", "b", fingerprints.resemblance(F.col("a"), F.col("b")).alias("r"),
        fingerprints.containment(F.col("a"), F.col("b")).alias("c"),
        fingerprints.distinct_shingles(F.col("a")).alias("n")).collect()}
    assert abs(got[1].r - 1496 / 2496) < 0.15 and abs(got[1].c - 0.75) < 0.15
    assert abs(got[1].n - 1996) < 600
    assert [got[i].r for i in (2, 3, 4, 5)] == [1.0, 1.0, 1.0, 0.0]
    assert got[3].a == [] and len(got[4].a) == 1 and got[4].n == 1
    both = " ".join(words[:2500])  # shingles of the two texts together
    merged = spark.createDataFrame([(a, b, both)], "a string, b string, c string").select(
        fingerprints.merge(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))).alias("m"),
        fingerprints.sketch(F.col("c")).alias("c")).first()
    assert merged.m == merged.c


def test_every_document_meets_the_next_one(spark):
    ids = [5, -3, 17, 40, 41, 8, 100, 99, 2]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    after = dict(zip(sorted(ids, reverse=True), sorted(ids, reverse=True)[1:] + [max(ids)]))
    for parts in (1, 4):
        got = {r.doc_id: r.after.text for r in fingerprints.with_next(docs, parts).collect()}
        assert got == {i: f"text {j}" for i, j in after.items()}
    one = fingerprints.with_next(docs.limit(1), 4).collect()
    assert [(r.doc_id, r.after.text) for r in one] == [(5, "text 5")]
    assert fingerprints.with_next(docs.limit(0), 4).count() == 0

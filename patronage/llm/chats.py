"""Chat formatting: turns made of typed parts become one training string.

A turn holds an ordered list of parts.  A text part is written out with its
control strings escaped; an image, audio or document part becomes a
placeholder, and what it refers to is recorded with the number of tokens that
it will expand to.  The result is kept as consecutive segments, each in or out
of the loss mask, so the mask needs no offsets and the whole operator is linear
in the conversation's length.  All expressions are Spark SQL functions.

Control strings start with ``<|``.  Inside texts a backslash is doubled and
``<|`` becomes ``<\\|``, which ``unescape`` reverses exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

# Tokens that one unit of an attachment expands to: an image's tiles, an
# audio clip's seconds, a document's pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

PART_TYPE = "struct<kind:string,text:string,ref:string,units:double>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    plain = F.replace(text, F.lit("<\\|"), F.lit("<|"))
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A turn's ``parts`` for plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units")))


def format_chats(turns: DataFrame, rates: dict[str, int] = TOKENS_PER_UNIT,
                 trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``turns(conv_id, turn, role, parts)``.

    Returns ``conv_id``, ``segments`` (array of text and whether it is under
    the loss mask; their texts joined are ``formatted``), ``formatted``, and
    ``attachments`` (kind, ref and expanded tokens, in placeholder order).

    Turns are ordered by ``turn``, then role, then content, so repeated turn
    numbers give one result.  A null role, text or part list counts as empty,
    null turn numbers come first, and a part of unknown kind is written as a
    placeholder ``<|other:kind|>`` that expands to no tokens.
    """
    is_text = lambda p: F.coalesce(p["kind"], F.lit("text")) == "text"
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    parts = F.filter(parts, lambda p: ~is_text(p) | (F.length(p["text"]) > 0))

    def show(p, i):
        before = F.get(parts, i - 1)
        # A control string may not arise where two texts meet either.
        meets = (i > 0) & is_text(before) & before["text"].endswith("<") & p["text"].startswith("|")
        kind = F.when(p["kind"].isin(*rates), p["kind"]).otherwise(F.concat(F.lit("other:"), escape(p["kind"])))
        return F.when(is_text(p), F.concat(F.when(meets, "\\").otherwise(""), escape(p["text"]))).otherwise(
            F.concat(F.lit("<|"), kind, F.lit("|>")))

    shown = F.transform(parts, show)

    def tokens(p):
        rate = F.lit(0)
        for kind, per_unit in rates.items():
            rate = F.when(p["kind"] == kind, per_unit).otherwise(rate)
        return F.ceil(F.coalesce(p["units"], F.lit(1.0)) * rate).cast("long")

    attached = F.transform(F.filter(parts, lambda p: ~is_text(p)),
                           lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                              tokens(p).alias("tokens")))
    role = F.coalesce(F.col("role"), F.lit(""))
    rendered = turns.select(
        F.col("conv_id"),
        F.struct(F.col("turn").alias("turn"), role.alias("role"),
                 F.array_join(shown, "").alias("content"), attached.alias("attached")).alias("t"))
    chats = (rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def pieces(t):
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)), F.lit(False)),
                       piece(t["content"], t["role"] == trained_role),
                       piece(F.lit(END), F.lit(False)))

    return (chats
            .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"),
                    F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"))
            .select("conv_id", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "attachments"))


def parse_chat(formatted: Column) -> Column:
    """Turns (role, text) read back from a formatted chat of text parts."""
    split = F.split(formatted, r"<\|turn\|>")
    written = F.slice(split, 2, F.size(split))  # nothing stands before the first mark
    fields = lambda t: F.split(t, r"<\|(?:says|end)\|>")
    return F.transform(written, lambda t: F.struct(
        unescape(fields(t)[0]).alias("role"), unescape(fields(t)[1]).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of formatted chats of text parts, taken from the output alone.

    ``turns_sha256`` covers the turns parsed back from the formatted string
    and ``loss_sha256`` the unescaped text under the loss mask, so equal
    digests prove that formatting lost nothing.
    """
    parsed = chats.select("conv_id", "segments", "formatted", parse_chat(F.col("formatted")).alias("turns"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    digests = parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.array_join(trained, "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    return digests.select("conv_id", "n_turns", "turns_sha256",
                          F.length("loss_text").cast("long").alias("loss_chars"),
                          F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")

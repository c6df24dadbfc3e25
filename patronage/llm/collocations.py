"""Phrases whose words stand together more often than by chance.

Phrases of up to five words are counted by dynamic itemset counting.  The texts
are dealt to shards, which are read in turn, again and again.  Single words are
counted from the first shard on.  As soon as both parts of a longer phrase (all
but its last and all but its first word) have reached the least count, it is
counted too, from the next shard on, until that shard comes round again.  Each
phrase so sees every shard exactly once, and lengths do not wait for each other.

When a part reached the least count stands in a Bloom filter whose slots hold the
number of that step, so tasks know from when to when a phrase is counted.  Its size
is bounded; where it is too small for all parts, some phrases are counted in vain,
and their exact counts drop them in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.llm.storage import stored
from patronage.llm.textbytes import Words, blocks, digest, mix

SHARDS = 3
MOST_SLOTS = 1 << 26          # bytes of the filter
BLOCK_BYTES = 1 << 20         # bytes of text that a task counts at once, or one text
BITMAP = 1 << 15              # bits of one of Spark's bitmaps
TASK_LETTERS = 1 << 22        # letters of all texts for each task that adds up counts
_COUNTS = "lang string, phrase string, size int, start int, n long"
# Upper case to lower case, the ends of a piece to \n, and the tab to a space.
_CLEAN = np.frombuffer(bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" "), np.uint8)


def _longer(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + word)


def _slots(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(size - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def _spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans behind each other, and their bounds."""
    bounds = np.concatenate(([0], np.cumsum(last - first)))
    return data[np.repeat(first - bounds[:-1], last - first) + np.arange(bounds[-1])], bounds


class _Words:
    """Words of consecutive texts: their hashes by language, their pieces and rows."""

    def __init__(self, langs: pa.Array, data: np.ndarray, bounds: np.ndarray):
        data = _CLEAN[data]
        words = Words(data, bounds)
        self.of, self.row = words.of, np.repeat(np.arange(len(bounds) - 1), np.diff(words.of))
        # Both terms only grow, so they are equal where the row and the piece are.
        self.piece = np.cumsum(data == 10)[words.first] + self.row if len(data) else self.row
        own = langs.dictionary_encode()
        lang = np.array([digest(x.encode()) for x in own.dictionary.to_pylist()], np.uint64)
        self.hashes = mix(words.hashes + lang[own.indices.to_numpy()[self.row]])
        # Each word with one space after it, so that a phrase is one span.
        self.joined, self.at = _spans(np.append(data, np.uint8(32)), words.first, words.last + 1)
        self.joined[self.at[1:] - 1] = 32

    def phrases(self, begin: np.ndarray, size: int) -> pa.Array:
        text, bounds = _spans(self.joined, self.at[begin], self.at[begin + size] - 1)
        return pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)])


def _block_counts(langs: pa.Array, words: _Words, step: int, cycle: int, longest: int, slots: np.ndarray):
    """The phrases of a block that are counted in this step."""
    def rows(langs, phrases, size, start, n):
        return pa.RecordBatch.from_arrays(
            [langs, phrases.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)),
             pa.array(start.astype(np.int32)), pa.array(n.astype(np.int64))], names=["lang", "phrase", "size", "start", "n"])

    total = len(words.hashes)
    if step < cycle:  # all words of a language, as the phrase without words
        own = langs.dictionary_encode()
        n = np.bincount(own.indices.to_numpy()[words.row], minlength=len(own.dictionary))
        yield rows(own.dictionary, pa.array([""] * len(n)), 0, np.zeros(len(n)), n)
    # Where phrases begin, their hashes, and the steps from which they are counted.
    begin, hashes, start = np.arange(total), words.hashes, np.zeros(total, np.int64)
    for size in range(1, longest + 1):
        now = np.flatnonzero((start <= step) & (step < start + cycle))
        if len(now):
            _, first, n = np.unique(hashes[now], return_index=True, return_counts=True)
            first = now[first]
            yield rows(langs.take(pa.array(words.row[begin[first]])), words.phrases(begin[first], size), size, start[first], n)
        if size == longest:
            return
        one, two = _slots(hashes, len(slots))
        known = np.where((slots[one] > 0) & (slots[two] > 0), np.maximum(slots[one], slots[two]), 0)
        since = np.zeros(total + 1, np.int64)
        # A full filter may know a phrase before that phrase is found itself.
        since[begin] = np.where(known > 0, np.maximum(known, start), 0)
        keep = (since[begin] > 0) & (since[begin + 1] > 0) & (begin + size < total)
        keep[keep] = words.piece[begin[keep] + size] == words.piece[begin[keep]]
        begin = begin[keep]
        if not len(begin):
            return
        hashes = _longer(hashes[keep], words.hashes[begin + size])
        start = np.maximum(since[begin], since[begin + 1])


def _count(step: int, cycle: int, longest: int, slots):
    def run(batches):
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1), BLOCK_BYTES):
                langs = batch.column(0).slice(row, len(bounds) - 1)
                yield from _block_counts(langs, _Words(langs, data, bounds), step, cycle, longest, slots.value)
    return run


def _places(size: int):
    """The slots of phrases, from 1."""
    def run(batches):
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1), BLOCK_BYTES):
                words = _Words(batch.column(0).slice(row, len(bounds) - 1), data, bounds)
                first, sizes = words.of[:-1], np.diff(words.of)
                hashes = words.hashes[first]
                for i in range(1, sizes.max()):
                    more = sizes > i
                    hashes[more] = _longer(hashes[more], words.hashes[first[more] + i])
                places = np.concatenate(_slots(hashes, size)).astype(np.int64) + 1
                yield pa.RecordBatch.from_arrays([pa.array(places)], names=["place"])
    return run


def _mark(slots: np.ndarray, phrases: DataFrame, step: int, tasks: int) -> bool:
    """Writes ``step`` to the empty slots of the phrases; true if there were any."""
    bitmaps = (phrases.select("lang", "phrase").mapInArrow(_places(len(slots)), "place long")
               .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).coalesce(tasks))
    new = False
    for row in bitmaps.toLocalIterator(prefetchPartitions=True):  # a bit for each slot at most
        part = slots[(row["bucket"] - 1) * BITMAP:row["bucket"] * BITMAP]
        free = (np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")[:len(part)] > 0) & (part == 0)
        part[free] = step
        new |= bool(free.any())
    return new


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """``lang, phrase, size, n``: exact counts of all phrases of up to
    ``longest`` words that stand at least ``least`` times in ``docs(lang, text)``.
    The phrase of size 0 counts all words of a language."""
    spark = docs.sparkSession
    shards = stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                                (F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard")), "shard")
    letters = shards.agg(F.sum(F.length("text"))).first()[0] or 0
    slots = np.zeros(min(MOST_SLOTS, max(BITMAP, 1 << (letters // 64).bit_length())), np.uint8)
    # Many steps over few texts would spend their time on starting tasks.
    tasks = max(spark.sparkContext.defaultParallelism, letters // TASK_LETTERS)
    shards = shards.coalesce(tasks)
    counts = spark.createDataFrame([], _COUNTS)
    step = newest = 0
    while step < newest + SHARDS:
        shared = spark.sparkContext.broadcast(slots)
        found = (shards.filter(F.col("shard") == step % SHARDS).select("lang", "text")
                 .mapInArrow(_count(step, SHARDS, longest, shared), _COUNTS))
        running = F.col("start") + SHARDS - 1 > step
        counts = stored(counts.unionByName(found).groupBy("lang", "phrase", "size", "start").agg(F.sum("n").alias("n"))
                        .filter((F.col("n") >= least) | (F.col("size") == 0) | running).coalesce(tasks))
        step += 1
        parts = counts.filter((F.col("n") >= least) & F.col("size").between(1, longest - 1) & (F.col("start") + SHARDS >= step))
        if _mark(slots, parts, step, tasks):
            newest = step
        shared.destroy()
    return counts.drop("start")


def cut_score(both: Column, words: Column, left: Column, right: Column) -> Column:
    """floor(1000 * both * words / (left * right)), exact beyond 64 bits."""
    whole = lambda c, digits: c.cast(f"decimal({digits},0)")
    top = whole(F.lit(1000) * whole(both, 15), 18) * whole(words, 19)
    return F.call_function("div", top, whole(left, 18) * whole(right, 19))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language that hold together best.

    Texts of ``docs(lang, text)`` are put in lower case (A-Z) and split at
    ``.,;:!?`` and line ends to pieces, and those to words at spaces and tabs.
    A phrase has 2 to ``longest`` words and ``a`` >= ``least`` places.  Cut in
    two, with ``l`` and ``r`` places of its parts among the ``n`` words of the
    language, it scores floor(1000 a n / (l r)); its lowest cut counts, of equal
    ones the first.  A phrase goes if a longer one holds it in at least ``share``
    percent of its places.  Returns ``lang, rank, phrase, a, l, r, n, score``.
    A null language is ``und``, null texts are empty, repeated rows count again.
    """
    counts = frequent_phrases(docs, least, longest)
    words = counts.filter("size = 0").select("lang", F.col("n").alias("words"))
    parts = counts.filter("size > 0")
    phrases = parts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    # Whatever holds a phrase also holds it with one word more, as often at least.
    inside = phrases.filter("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    held = inside.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = (phrases.join(held, ["lang", "phrase"], "left")
            .filter(F.col("held").isNull() | (F.lit(100) * F.col("held") < F.lit(share) * F.col("a"))).drop("held"))
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    side = lambda part, n: parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .join(F.broadcast(words) if words.count() <= 10_000 else words, "lang")
              .withColumn("score", cut_score(F.col("a"), F.col("words"), F.col("l"), F.col("r"))))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("words").alias("n"))).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))

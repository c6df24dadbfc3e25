"""Substring deduplication: removes passages that stand anywhere else too.

A window is a fixed number of consecutive words.  Each window belongs to its
minimiser, the word group in it with the smallest hash, so equal windows always
share one.  Consecutive windows with the same minimiser form a run (a
super-k-mer), which is handled as one piece instead of window by window:

1. Each run is first described by two hashes: its minimiser and its words.
   A window can only repeat if its minimiser does.
2. Runs that repeat as a whole need no closer look.
3. Where different runs share a minimiser, one copy of each travels as a packed
   string to the minimiser's bucket.  There the windows are sorted, and equal
   neighbours are repeats.  The windows of a bucket with very many runs, as
   around a passage with ever new neighbours, are dealt out by their own
   digests instead, so no task holds the bucket.
4. The marks, one bit for each window of a run, go back to the documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.documents import one_row_per_id
from patronage.llm.storage import small_side, stored
from patronage.llm.textbytes import Words, between, blocks, running

WINDOW = 35
GROUP = 8                     # words of a minimiser
RUN = WINDOW - GROUP + 1      # most windows of a run, so its marks fit a long
LARGE = 5000                  # different runs that one task holds for a bucket at most
_PLACE = np.uint64((1 << 24) - 1)


def _minimisers(words: Words) -> np.ndarray:
    """Per window, the smallest word group's hash (upper 40 bits) and place.
    Places have 24 bits, so they count anew from each stretch of a longer text."""
    n = len(words.hashes) - WINDOW + 1
    step = int(_PLACE) - WINDOW
    return np.concatenate([_lowest(words.hashes[i:min(i + step, n) + WINDOW - 1]) for i in range(0, n, step)])


def _lowest(hashes: np.ndarray) -> np.ndarray:
    sums, n = running(hashes), len(hashes) - GROUP + 1
    at = np.arange(n, dtype=np.uint64)
    low = (between(sums, np.arange(n), np.arange(GROUP, n + GROUP)) & ~_PLACE) | at
    reach = 1
    while 2 * reach <= RUN:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:len(low) - (RUN - reach)], low[RUN - reach:])


def _runs(batches):
    """Super-k-mers of each text."""
    for batch in batches:
        for row, data, bounds in blocks(batch.column(1)):
            words = Words(data, bounds)
            if len(words.first) < WINDOW:
                continue
            low = _minimisers(words)
            sizes = np.maximum(np.diff(words.of) - WINDOW + 1, 0)
            doc = np.repeat(np.arange(len(sizes)), sizes)  # of every window inside one text
            place = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            low = low[words.of[doc] + place]
            new = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (doc[1:] != doc[:-1]))))
            if not len(doc):
                continue
            length = np.diff(np.append(new, len(doc)))
            first = words.of[doc[new]] + place[new]
            body = between(running(words.hashes), first, first + length + WINDOW - 1)
            yield pa.RecordBatch.from_arrays(
                [(low[new] >> np.uint64(24)).astype(np.int64), body.view(np.int64),
                 batch.column(0).take(pa.array(doc[new] + row)), place[new].astype(np.int32),
                 length.astype(np.int32)], names=["bucket", "body", "doc_id", "first", "windows"])


def _pack(batches):
    """Packed strings of the runs listed in ``runs``, cut from the texts."""
    for batch in batches:
        out = []
        for text, runs in zip(batch.column(0), batch.column(1)):
            words = text.as_py().encode().split()
            for r in runs.as_py():
                out.append((r["bucket"], r["body"], b" ".join(
                    words[r["first"]:r["first"] + r["windows"] + WINDOW - 1]).decode(), r["large"]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.bool_()))],
            names=["bucket", "body", "packed", "large"])


def _digests(packed: str) -> list[bytes]:
    """A digest of each window of a run."""
    words = packed.split(" ")
    return [hashlib.blake2b("\0".join(words[i:i + WINDOW]).encode(), digest_size=16).digest()
            for i in range(len(words) - WINDOW + 1)]


def _windows(batches):
    """One row for each window of the packed runs."""
    for batch in batches:
        found = [_digests(p) for p in batch.column(2).to_pylist()]
        run = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(run), batch.column(1).take(run), pa.array([i for f in found for i in range(len(f))], pa.int32()),
             pa.array([d for f in found for d in f], pa.binary())], names=["bucket", "body", "at", "digest"])


def _count(batches):
    """Marks the repeated windows of each bucket's runs; a bucket's rows are
    next to each other."""
    def marked(rows):
        windows = []
        for at, packed in enumerate(rows["packed"]):
            windows += [(digest, at, i) for i, digest in enumerate(_digests(packed))]
        windows.sort()
        marks = [0] * len(rows["body"])
        for (x, a, i), (y, b, j) in zip(windows, windows[1:]):
            if x == y:
                marks[a] |= 1 << i
                marks[b] |= 1 << j
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["bucket"], pa.int64()), pa.array(rows["body"], pa.int64()),
             pa.array(marks, pa.int64())], names=["bucket", "body", "marks"])

    rows = {"bucket": [], "body": [], "packed": []}
    for batch in batches:
        for name, column in zip(rows, batch.columns):
            rows[name] += column.to_pylist()
        if rows["bucket"]:  # the last bucket may go on in the next batch
            done = rows["bucket"].index(rows["bucket"][-1])
            if done:
                yield marked({k: v[:done] for k, v in rows.items()})
                rows = {k: v[done:] for k, v in rows.items()}
    if rows["bucket"]:
        yield marked(rows)


def _strip(batches):
    """Texts without the words that marked windows cover."""
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, runs in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            sizes.append(len(words))
            if runs.is_valid:
                edge = np.zeros(len(words) + 1, np.int32)
                for r in runs.as_py():
                    for i in range(r["marks"].bit_length()):
                        if r["marks"] >> i & 1:
                            edge[r["first"] + i] += 1
                            edge[r["first"] + i + WINDOW] -= 1
                covered = np.cumsum(edge)[:-1] > 0
                removed.append(int(covered.sum()))
                words = [w for w, c in zip(words, covered.tolist()) if not c]
            else:
                removed.append(0)
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def _packed(docs: DataFrame, bodies: DataFrame) -> DataFrame:
    """``(bucket, body, packed, large)``: the words of each body, from one
    document, and whether its bucket is large.  All texts move only once."""
    wanted = (bodies.groupBy(F.col("one.doc_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("bucket", "body", "one.first", "one.windows", (F.col("bodies") > LARGE).alias("large"))).alias("runs")))
    return stored(docs.join(wanted, "doc_id").select("text", "runs").mapInArrow(
        _pack, "bucket long, body long, packed string, large boolean"), "large")


def _count_large(packed: DataFrame) -> DataFrame:
    """Marks as ``_count`` makes them, for buckets of any size."""
    windows = stored(packed.mapInArrow(_windows, "bucket long, body long, at int, digest binary"))
    repeated = stored(windows.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest"))
    return (windows.join(small_side(repeated), "digest").groupBy("bucket", "body")
            .agg(F.expr("bit_or(shiftleft(1L, at))").alias("marks")))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, first, marks)``: bit i of marks says that the window of
    document ``doc_id`` at word ``first + i`` starts somewhere else as well."""
    runs = stored(docs.mapInArrow(_runs, "bucket long, body long, doc_id long, first int, windows int"))
    bodies = runs.groupBy("bucket", "body").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "windows")).alias("one"))
    shared = bodies.groupBy("bucket").agg(F.count("*").alias("bodies"), F.sum("copies").alias("runs"))
    bodies = stored(bodies.join(shared.filter("runs > 1"), "bucket"))
    packed = _packed(docs, bodies.filter("bodies > 1"))
    counted = (packed.filter("NOT large").select("bucket", "body", "packed").repartition("bucket")
               .sortWithinPartitions("bucket").mapInArrow(_count, "bucket long, body long, marks long"))
    large = packed.filter("large").select("bucket", "body", "packed")
    if not large.isEmpty():
        counted = counted.unionByName(_count_large(large))
    whole = F.expr("shiftleft(1L, one.windows) - 1")
    marks = bodies.select("bucket", "body", "copies", whole.alias("whole")).join(
        counted, ["bucket", "body"], "left").select(
        "bucket", "body", F.when(F.col("copies") > 1, F.col("whole")).otherwise(F.col("marks")).alias("marks"))
    # From a written table, Spark can split the runs of a text with very many copies.
    return runs.join(stored(marks.filter("marks != 0")), ["bucket", "body"]).select("doc_id", "first", "marks")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes repeated passages from ``docs(doc_id, text)``.

    Every word covered by a 35-word window whose words also start elsewhere, in
    the same document or another, goes from all its places.  Returns ``doc_id,
    n_words, n_removed, kept`` with the remaining words joined by one space.  A
    null text has no words; texts under 35 words stay whole.  Repeated rows are
    one document, and a text with a null id gets a negative one.
    """
    docs = one_row_per_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    marks = repeated_runs(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "marks")).alias("runs"))
    return docs.join(marks, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _strip, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without repeated passages, as a digest."""
    stripped = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

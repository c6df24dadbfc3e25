"""Line deduplication: drops lines that stand in many documents.

A line's key is the line without white space at its ends, in lower case (A-Z).
Most keys stand in one document only, and two Bloom filters keep those from
being shuffled:

1. Each task turns its texts to digests of their keys, one row for each key with
   the number of documents and the first place, and stores them.
2. The keys set bits in a filter for keys seen once; a bit that is set again, by
   another task or document, is also set in the filter for keys seen twice.
   Only set bits travel, and each slice of the filters is merged in one place.
3. Keys that miss the second filter stand in one document.  Only the others are
   shuffled, and their documents are counted exactly by 128-bit digests.
4. The counted keys go back to the texts: those in the most documents, whose
   number is bounded, to all tasks, the others by a join.

The filters take at most 2**28 bits.  Where keys outnumber them, more keys are
counted for nothing, but none is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.storage import stored

MOST_BITS = 1 << 28
SLICE = 1 << 20               # bits of a filter that are merged in one place
BUFFER = 1 << 20              # keys whose bits a task gathers before it sends them
SENT_KEYS = 1 << 19           # keys that are sent to all tasks at most
_COUNTED = "a long, b long, documents long, first struct<doc_id:long,line:int>"


def _digests(text: str | None) -> list[bytes]:
    """A 16-byte digest of each line's key; empty keys have an empty one."""
    keys = (k.strip() for k in (text or "").encode().lower().split(b"\n"))
    return [k and hashlib.blake2b(k, digest_size=16).digest() for k in keys]


def _halves(digests: list[bytes]) -> list[pa.Array]:
    both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return [pa.array(both[:, 0]), pa.array(both[:, 1])]


def _counted(batches):
    """The keys of each batch, with their documents and first place."""
    place = pa.struct([("doc_id", pa.int64()), ("line", pa.int32())])
    for batch in batches:
        count, first = {}, {}
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = {}
            for line, digest in enumerate(_digests(text.as_py())):
                if digest:
                    own.setdefault(digest, line)
            for digest, line in own.items():
                count[digest] = count.get(digest, 0) + 1
                here = (doc_id is not None, doc_id, line)  # null ids come first, as in Spark
                if digest not in first or here < first[digest]:
                    first[digest] = here
        yield pa.RecordBatch.from_arrays(
            [*_halves(list(count)), pa.array(count.values(), pa.int64()),
             pa.array([{"doc_id": f[1], "line": f[2]} for f in first.values()], place)],
            names=["a", "b", "documents", "first"])


def _bits(batch, mask: int) -> np.ndarray:
    """The two bits of each key."""
    return np.concatenate([batch.column(i).to_numpy().view(np.uint64) & np.uint64(mask) for i in (0, 1)])


def _set_bits(mask: int):
    """Rows of bits for each slice, as 2 * place, plus 1 if set more than once."""
    def send(bits, again):
        bits, at, n = np.unique(bits, return_index=True, return_counts=True)
        seen_twice = np.zeros(len(bits), bool)
        seen_twice[np.searchsorted(bits, again)] = True
        packed = ((bits % SLICE) * 2 + ((n > 1) | seen_twice)).astype("<u4")
        slices, first = np.unique(bits // SLICE, return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(slices.astype(np.int32)), pa.array([p.tobytes() for p in np.split(packed, first[1:])], pa.binary())],
            names=["slice", "bits"])

    def run(batches):
        bits, again, held = [], [], 0
        for batch in batches:
            new = _bits(batch, mask)
            bits.append(new)
            again.append(new[np.tile(batch.column(2).to_numpy() > 1, 2)])
            held += len(batch)
            if held >= BUFFER:
                yield send(np.concatenate(bits), np.concatenate(again))
                bits, again, held = [], [], 0
        if held:
            yield send(np.concatenate(bits), np.concatenate(again))
    return run


def _merge(width: int):
    """The second filter of each slice; rows of a slice follow each other."""
    def finished(current, twice):
        return pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], names=["slice", "twice"])

    def run(batches):
        current = None
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current:
                    if current is not None:
                        yield finished(current, twice)
                    current, once, twice = number, np.zeros(width, bool), np.zeros(width, bool)
                bits = np.frombuffer(packed.as_buffer(), "<u4")
                place = bits >> 1
                twice[place[(bits & 1 == 1) | once[place]]] = True
                once[place] = True
        if current is not None:
            yield finished(current, twice)
    return run


def repeated_lines(docs: DataFrame, documents: int = 2) -> tuple[DataFrame, int]:
    """Keys in at least ``documents`` rows of ``docs(doc_id, text)``, two or more, as
    ``a, b`` (the digest's halves), ``documents`` and ``first`` (lowest doc_id,
    then line); and a bound for the sum of all keys' documents."""
    keys = stored(docs.select("doc_id", "text").mapInArrow(_counted, _COUNTED))
    total = keys.agg(F.count("*").alias("keys"), F.sum("documents").alias("documents")).first()
    size = min(MOST_BITS, max(SLICE, 1 << (8 * total["keys"]).bit_length()))
    slices = (keys.mapInArrow(_set_bits(size - 1), "slice int, bits binary").repartition("slice")
              .sortWithinPartitions("slice").mapInArrow(_merge(SLICE), "slice int, twice binary"))
    seen = np.zeros(size // 8, np.uint8)
    for row in slices.toLocalIterator():  # MOST_BITS / 8 bytes at most
        seen[row["slice"] * SLICE // 8:(row["slice"] + 1) * SLICE // 8] = np.frombuffer(row["twice"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(seen)

    def suspected(batches):
        for batch in batches:
            bits = _bits(batch, size - 1)
            hit = (shared.value[bits >> np.uint64(3)] >> (np.uint64(7) - (bits & np.uint64(7))).astype(np.uint8) & 1).reshape(2, -1)
            yield batch.filter(pa.array(hit.all(axis=0)))

    counted = keys.mapInArrow(suspected, _COUNTED).groupBy("a", "b").agg(
        F.sum("documents").alias("documents"), F.min("first").alias("first"))
    return stored(counted.filter(F.col("documents") >= documents)), total["documents"] or 0


def _lines(batches):
    """The keys of each text."""
    for batch in batches:
        found = [sorted({d for d in _digests(t.as_py()) if d}) for t in batch.column(1)]
        row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), *_halves([d for f in found for d in f])], names=["row", "a", "b"])


def drop_repeated_lines(docs: DataFrame, documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Drops the lines of ``docs(doc_id, text)`` whose key stands in at least
    ``documents`` rows, which is two or more.

    All places of such a line go; ``keep_first`` leaves its first place in the
    row with the lowest doc_id (a null id comes first).  Returns ``doc_id,
    n_lines, n_dropped, kept``.  A null or empty text is one empty line.  Lines of
    white space have no key and stay.  Each row counts as a document, so repeated
    rows count again; ``keep_first`` keeps the line in each of them if they are
    the first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated, total = repeated_lines(docs, documents)
    # At most SENT_KEYS keys can stand in more documents than this.
    often = 0 if repeated.count() <= SENT_KEYS else total // SENT_KEYS
    entry = F.struct("a", "b", "first")
    sent = spark.sparkContext.broadcast({
        np.array([r["a"], r["b"]], np.int64).tobytes(): tuple(r["first"]) if keep_first else None
        for r in repeated.filter(F.col("documents") > often).toLocalIterator()})
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    if often:
        # Rows with the same hash may share their lists: all keys in them are repeated.
        rest = (docs.select("row", "text").mapInArrow(_lines, "row long, a long, b long")
                .join(repeated.filter(F.col("documents") <= often), ["a", "b"])
                .groupBy("row").agg(F.collect_set(entry).alias("keys")))
        docs = docs.join(rest, "row", "left")
    else:
        docs = docs.withColumn("keys", F.lit(None).cast("array<struct<a:long,b:long,first:struct<doc_id:long,line:int>>>"))

    def strip(batches):
        for batch in batches:
            sizes, dropped, texts = [], [], []
            for doc_id, text, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = {np.array([k["a"], k["b"]], np.int64).tobytes(): tuple(k["first"].values()) if keep_first else None
                       for k in keys or ()}
                lines, kept = (text or "").split("\n"), []
                for i, (line, digest) in enumerate(zip(lines, _digests(text))):
                    known = sent.value if digest in sent.value else own
                    if digest not in known or keep_first and known[digest] == (doc_id, i):
                        kept.append(line)
                sizes.append(len(lines))
                dropped.append(len(lines) - len(kept))
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept"])
    return docs.select("doc_id", "text", "keys").mapInArrow(strip, "doc_id long, n_lines long, n_dropped long, kept string")


def drop_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without lines that ten documents share."""
    stripped = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return stripped.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

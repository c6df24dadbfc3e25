"""Best-fit packing of tokenised documents into sequences of fixed length.

Only lengths matter for packing, and there are at most as many different ones
as a sequence has tokens.  So the plan is made from a histogram whose size does
not grow with the corpus:

1. Reduction (Martello and Toth): a piece that fills a sequence alone or with
   the largest partner that fits is fixed for good where every other choice
   could be exchanged for it without loss.
2. The rest is packed best fit, longest pieces first.

The plan says how many sequences hold which lengths.  Pieces of one length are
interchangeable, so each takes the place of its number among them.
"""

from __future__ import annotations

import bisect
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.storage import stored
from patronage.llm.tokens import PieceEncoder, default_vocabulary, encoded

CAPACITY = 2048
END_OF_TEXT = 0


def reduce_dominated(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fixes sequences that are part of some best packing and removes their
    pieces from ``left`` (pieces by length).  A piece a is fixed alone if
    nothing fits with it; with the largest b that fits if they fill the
    sequence, or if no two others fit with a."""
    fixed, changed = [], True
    while changed:
        changed = False
        for a in sorted(left, reverse=True):
            while left.get(a):
                left[a] -= 1
                sizes = sorted(s for s, n in left.items() if n)
                left[a] += 1
                at = bisect.bisect_right(sizes, capacity - a)
                if not at:
                    fixed.append(((a,), left.pop(a)))
                    changed = True
                    break
                b, least = sizes[at - 1], sizes[0]
                second = least if left[least] - (least == a) > 1 else (sizes[1] if len(sizes) > 1 else capacity)
                if a + b != capacity and a + least + second <= capacity:
                    break
                n = left[a] // 2 if a == b else min(left[a], left[b])
                fixed.append(((a, b), n))
                left[a] -= n
                left[b] -= n
                changed = True
    return fixed


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs pieces by length, longest first, each where the least room stays.
    Equal sequences are handled together."""
    rooms: dict[int, list] = {}  # free tokens: [(lengths, sequences)]
    for size in sorted((s for s, n in left.items() if n), reverse=True):
        n = left[size]
        while n:
            room = min((r for r in rooms if r >= size), default=capacity)
            held, count = rooms[room].pop() if room in rooms else ((), n)
            if room in rooms and not rooms[room]:
                del rooms[room]
            each = min(room // size, n)
            used = min(count, n // each)
            if held and used < count:
                rooms.setdefault(room, []).append((held, count - used))
            rooms.setdefault(room - each * size, []).append((held + (size,) * each, used))
            n -= used * each
    return [group for groups in rooms.values() for group in groups]


def plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces: (length, number of the first piece, pieces, sequence
    of the first, offset); each next piece goes to the next sequence."""
    left, places, taken, sequence = dict(lengths), [], {}, 0
    for held, count in reduce_dominated(left, capacity) + best_fit(left, capacity):
        offset = 0
        for size in held:
            places.append((size, taken.get(size, 0), count, sequence, offset))
            taken[size] = taken.get(size, 0) + count
            offset += size
        sequence += count
    return places


def _pieces(path: str, capacity: int):
    def run(batches):
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for row, tokens in encoded(batch.column(1), PieceEncoder, path):
                data, n = tokens.astype("<u4").tobytes() + END_OF_TEXT.to_bytes(4, "little"), len(tokens) + 1
                start, size = 0, (n - 1) % capacity + 1  # the first piece takes what is over
                for piece in range(-(-n // capacity)):
                    nth = seen[size] = seen.get(size, -1) + 1
                    rows.append((ids[row], piece, start, size, zlib.crc32(data[4 * start:4 * (start + size)]), task, nth))
                    start, size = start + size, capacity
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 7,
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
    return run


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Places every row of ``docs(doc_id, text)``, tokenised and ended by id 0.

    Documents longer than a sequence are cut into full pieces after a first,
    shorter one.  Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A null or empty text is one token.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _pieces(vocabulary or default_vocabulary(), capacity),
        "doc_id long, piece long, start long, length long, ids_crc32 long, task long, nth long"))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most ``capacity`` lengths reach the driver.
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        plan(lengths, capacity), "length long, first long, pieces long, sequence long, offset long")
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    at = F.broadcast(places.withColumnRenamed("length", "size"))
    fits = (F.col("length") == F.col("size")) & (F.col("number") >= F.col("first")) & (
        F.col("number") < F.col("first") + F.col("pieces"))
    return numbered.join(at, fits).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))

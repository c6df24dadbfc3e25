"""Near-duplicate documents by SetSketch registers.

A document's set of five-word shingles is summarised by registers: for each of
many hash functions, the smallest exponential variate of the set on a
logarithmic scale.  Registers of parts merge by taking maxima, and those of
similar sets agree more often.

1. Documents with equal sets form one class.
2. Bands of registers put classes into buckets.
3. Each class is compared with the likeliest of its buckets' lowest members.
   A pair's similarity is first estimated from the registers by maximum
   likelihood, then confirmed on the whole shingle sets.  This joins most
   copies to their group at one comparison for each.
4. Classes whose buckets still hold several groups meet again by their rarest
   shingles, which every pair above the threshold shares, and are compared with
   a few members (pivots) of each such bucket at a time, until none holds an
   open pair.  Classes of one group need no comparison.  No pair is dropped.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.documents import one_row_per_id
from patronage.llm.storage import small_side, stored
from patronage.llm.textbytes import Words, blocks, mix, shingle_sets

THRESHOLD = 75           # percent of the union that two sets must share
REGISTERS, BAND = 128, 4  # a pair at the threshold shares no band in 1 of 190,000 cases
BASE = 1.02              # of the registers' scale; chance agreements are under 1 %
ESTIMATE_FROM = 0.58     # estimates this low are over 4 deviations under the threshold
PIVOTS = 256             # members of a bucket that are compared with all others at a time
_ODD = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set; sets must not be empty."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low = np.empty((len(sets), REGISTERS), np.uint64)
    for r, odd in enumerate(_ODD):
        low[:, r] = np.minimum.reduceat(flat * odd, starts)
    exponential = -np.log1p(-np.minimum((low + 1.0) / 2.0 ** 64, 1 - 1e-16))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 1000, 0, 65535).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from how many registers of a
    are above, below and equal to b's, given the sets' sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    p = lambda x: np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    more, less = p(u - (1 - u) * j), p((1 - u) - u * j)
    same = np.clip(1 - more - less, 1e-9, 1)
    score = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(same)
    return j[np.arange(len(a)), score.argmax(1)]


def _sketch(batches):
    for batch in batches:
        for row, data, bounds in blocks(batch.column(1)):
            sets = shingle_sets(Words(data, bounds, lower=True))
            full = [i for i, s in enumerate(sets) if len(s)]
            found = registers([sets[i] for i in full]) if full else []
            keys, marks = [None] * len(sets), [None] * len(sets)
            for i, r in zip(full, found):
                keys[i] = hashlib.md5(sets[i].tobytes(), usedforsecurity=False).digest()
                marks[i] = r.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(marks, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "registers"])


def _sets(batches):
    for batch in batches:
        for row, data, bounds in blocks(batch.column(1)):
            sets = shingle_sets(Words(data, bounds, lower=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["rep", "shingles"])


def _listed(batches):
    """A row for each shingle."""
    for batch in batches:
        for rep, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = np.frombuffer(value.as_buffer(), np.int64)
            for at in range(0, len(shingles), 1 << 17):
                part = shingles[at:at + (1 << 17)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), rep)), pa.array(np.full(len(part), len(shingles))), pa.array(part)],
                    names=["rep", "n", "shingle"])


def _matrix(column) -> np.ndarray:
    return np.stack([np.frombuffer(x, "<u2") for x in column.to_pylist()])


def _likely(batches):
    for whole in batches:
        for row in range(0, whole.num_rows, 1024):  # bounds the estimate's matrices
            batch = whole.slice(row, 1024)
            j = estimate(_matrix(batch.column(2)), _matrix(batch.column(3)),
                         batch.column(4).to_numpy(), batch.column(5).to_numpy())
            out = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(j)],
                                             names=["a", "b", "likely"])
            yield out.filter(pa.array(j >= ESTIMATE_FROM))


def _confirmed(batches):
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= THRESHOLD * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` of links ``(a, b)``: root is the smallest node that can
    be reached.  Alternates large and small stars until the links are stars."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct())
    while True:
        # Done when each linked node has one link, to a node that has none itself.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter(
                "up > 1 OR up = 1 AND down = 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Each node and its higher neighbours go to its lowest neighbour.
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = large.union(low.select("a", "m")).filter("a != b").distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        small = links.join(low, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(low.select("a", "m")).distinct())


def _between_roots(roots: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs(a, b)`` of different roots, with a_root and b_root."""
    for side in ("a", "b"):
        at = roots.select(F.col("rep").alias(side), F.col("root").alias(f"{side}_top"))
        pairs = pairs.join(at, side, "left").withColumn(f"{side}_root", F.coalesce(f"{side}_top", side))
    return pairs.filter("a_root != b_root").select("a", "b", "a_root", "b_root")


def _merge(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Updates ``roots(rep, root)`` by links between representatives."""
    merged = stored(components(_between_roots(roots, links).select(
        F.col("a_root").alias("a"), F.col("b_root").alias("b"))))
    moved = roots.join(merged.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
    # A former root had no row of its own.
    return stored(moved.select("rep", F.coalesce("top", "root").alias("root"))
                  .union(merged.select("node", "root")))


def _tops(parents: DataFrame) -> DataFrame:
    """``(rep, root)`` of ``(a, b)`` with one, smaller b for each a: follows the
    steps from b to b by doubling them until all end at the top."""
    roots = stored(parents.select(F.col("a").alias("rep"), F.col("b").alias("root"), F.lit(True).alias("moved")))
    while not roots.filter("moved").isEmpty():
        above = roots.select(F.col("rep").alias("root"), F.col("root").alias("top"))
        roots = stored(roots.join(above, "root", "left").select(
            "rep", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")))
    return roots.drop("moved")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """``(bucket, rep, n, place, leads)``: the rarest shingles of each of ``sets(rep,
    shingles)``, as far as another set has them; n is the set's size.

    With shingles ordered from rare to common, two sets above the threshold
    share one within the first quarter of both and, as the shorter set needs
    6/7 of itself shared, within its first seventh.  ``leads`` marks the latter.
    So texts that share only a common passage meet in no bucket.
    """
    each = stored(sets.mapInArrow(_listed, "rep long, n long, shingle long"))
    common = each.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    shared = (each.join(common, "shingle").groupBy("rep", "n")
              .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared")))
    # Shingles of one set only stand first and need no bucket.
    placed = shared.select("rep", "n", (F.col("n") - F.size("shared")).alias("alone"), F.posexplode("shared"))
    return stored(placed.withColumn("place", F.col("alone") + F.col("pos")).filter(
        f"place <= n - ceil({THRESHOLD} * n / 100)").select(
        F.col("col.shingle").alias("bucket"), "rep", "n", "place",
        F.expr(f"place <= n - ceil({2 * THRESHOLD} * n / {100 + THRESHOLD})").alias("leads")))


def link_classes(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``(rep, root)`` of the classes ``(rep, n_shingles, registers)`` that are
    linked with a smaller one; ``docs(doc_id, text)`` gives their texts."""
    width = 2 * BAND
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width))
                      for i in range(REGISTERS // BAND)])
    buckets = classes.select("rep", F.explode(bands).alias("bucket"))
    lowest = buckets.groupBy("bucket").agg(F.min("rep").alias("b"), F.count("*").alias("n"))
    buckets = stored(buckets.join(lowest.filter("n > 1").drop("n"), "bucket"))
    met = small_side(stored(buckets.select(F.col("rep").alias("doc_id")).distinct()))
    sets = stored(docs.join(met, "doc_id", "left_semi").select("doc_id", "text")
                  .mapInArrow(_sets, "rep long, shingles binary"))
    marks = classes.select("rep", "registers", "n_shingles")

    def with_both(pairs, table, columns):
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("rep").alias(side), *[
                F.col(c).alias(f"{side}_{c}") for c in columns]), side)
        return pairs.select("a", "b", *[f"{side}_{c}" for c in columns for side in ("a", "b")])

    def estimated(pairs):
        return stored(with_both(pairs.distinct(), marks, ["registers", "n_shingles"])
                      .mapInArrow(_likely, "a long, b long, likely double"))

    def likeliest(likely):
        return likely.groupBy("a").agg(F.max_by("b", "likely").alias("b"))

    def confirmed(pairs):
        return with_both(pairs, sets, ["shingles"]).mapInArrow(_confirmed, "a long, b long")

    # Each class and the likeliest of its buckets' lowest members: most copies
    # join their group here, so that few pairs are open afterwards.
    likely = estimated(buckets.filter("rep > b").select(F.col("rep").alias("a"), "b"))
    roots = _tops(confirmed(likeliest(likely)))
    top = F.coalesce("root", "rep").alias("root")
    members = buckets.join(roots, "rep", "left").select("bucket", "rep", top)
    mixed = members.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y"))
    still = members.join(mixed.filter("x != y").select("bucket"), "bucket").select("rep").distinct()
    entries = rare_shingles(sets.join(small_side(stored(still)), "rep", "left_semi"))
    while True:
        members = entries.join(roots, "rep", "left").select("bucket", "rep", "n", "place", "leads", top)
        parts = members.groupBy("bucket", "root").agg(F.count("*").alias("size"), F.sum(F.col("leads").cast("int")).alias("leading"))
        parts = parts.groupBy("bucket").agg(
            F.max_by("root", "size").alias("largest"), F.sum("leading").alias("leading"),
            (F.sum("size") - F.max("size")).alias("others"))
        members = stored(members.join(parts.filter("leading > 0 AND others > 0"), "bucket"))
        if members.isEmpty():
            return roots
        # An open pair has a leading member, and one outside the largest part.
        first = Window.partitionBy("bucket").orderBy("rep")
        pivots = (members.filter("IF(leading <= others, leads, root != largest)")
                  .withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= PIVOTS)
                  .select("bucket", *[F.col(c).alias(f"p_{c}") for c in ("rep", "n", "place", "root")]))
        # A pair's first common shingle leaves enough of both sets behind it.
        likely = estimated(members.join(pivots, "bucket").filter(
            f"root != p_root AND {100 + THRESHOLD} * least(n - place, p_n - p_place) >= {THRESHOLD} * (n + p_n)")
            .select(F.greatest("rep", "p_rep").alias("a"), F.least("rep", "p_rep").alias("b")))
        # Each member's likeliest partner first; the rest only where still apart.
        best = stored(confirmed(likeliest(likely)))
        if not best.isEmpty():
            roots = _merge(roots, best)
        rest = likely.select("a", "b").join(likeliest(likely), ["a", "b"], "left_anti")
        apart = stored(confirmed(_between_roots(roots, rest).select("a", "b")))
        if not apart.isEmpty():
            roots = _merge(roots, apart)
        entries = members.select("bucket", "rep", "n", "place", "leads").join(
            pivots.select("bucket", F.col("p_rep").alias("rep")), ["bucket", "rep"], "left_anti")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of ``docs(doc_id, text)``, where repeated rows are one
    document and a text with a null id gets a negative one.

    Returns ``doc_id, n_shingles, component_id, kept``: documents whose shingle
    sets share at least 75 % of their union are linked, the component is named
    after its smallest doc_id, and that document is kept.  A text without words
    (or null) has no shingles and is linked with nothing.
    """
    docs = one_row_per_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    sketches = stored(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_key binary, registers binary"))
    full = sketches.filter("set_key IS NOT NULL")
    classes = stored(full.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "registers")).alias("c"))
        .select("set_key", F.col("c.doc_id").alias("rep"), "c.n_shingles", "c.registers"))
    roots = link_classes(classes, docs)
    named = classes.select("set_key", "rep").join(roots, "rep", "left").select(
        "set_key", F.coalesce("root", "rep").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))

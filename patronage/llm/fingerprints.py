"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch keeps the k smallest distinct hashes of a text's five-word shingles.
Sketches of parts merge into the sketch of the whole, and two sketches estimate
resemblance, containment and the number of distinct shingles.  All expressions
are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
SHINGLE_WORDS = 5
_SPAN = 2.0 ** 64


def sketch(text: Column, k: int = K, words: int = SHINGLE_WORDS) -> Column:
    """Sorted array of at most ``k`` hashes.  A text of fewer words is one
    shingle; a null text or one without words has an empty sketch."""
    def of(split):
        # Words beyond the end are null, which a hash passes over.
        hashes = F.transform(F.sequence(F.lit(0), F.greatest(F.size(split) - words, F.lit(0))),
                             lambda i: F.xxhash64(*[F.get(split, i + j) for j in range(words)]))
        return F.when(F.size(split) == 0, F.array().cast("array<bigint>")).otherwise(_smallest(hashes, k))

    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # A lambda's argument is computed once; an expression used inside one is
    # computed anew for every element.
    return F.transform(F.array(split), of)[0]


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the shingle sets; two empty ones are
    alike (1.0)."""
    union = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(a, -1).cast("double") + _SPAN / 2) / _SPAN
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too; 1.0 for an empty a."""
    r = resemblance(a, b, k)
    both = distinct_shingles(a, k) + distinct_shingles(b, k)
    share = r * both / (1 + r) / distinct_shingles(a, k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), share))


def as_text(a: Column) -> Column:
    """A sketch as one string of hexadecimal hashes."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), "")


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Adds ``sketch`` and ``after``, the text and sketch of the next row in
    descending order of ``doc_id``; the last row takes from the first.

    Documents are dealt to ranges between ids that exist, ``bounds``.  The
    highest id of a range is also what follows the lowest id of the range
    above it, so a copy of it is sent there and no range needs another.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 100_000).alias("b"),
                    F.max("doc_id").alias("top")).first()
    bounds = sorted({*(cuts["b"] or []), cuts["top"]} - {None})
    below = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b < F.col("doc_id")))
    homes = F.when(F.col("doc_id").isin(bounds), F.array(below, (below + 1) % len(bounds))).otherwise(F.array(below))
    dealt = (docs.withColumn("homes", homes if bounds else F.array(F.lit(0)))
             .select("doc_id", "text", F.posexplode("homes").alias("copy", "home"))
             .repartition(parts, "home")
             .withColumn("sketch", sketch(F.col("text"))))
    # The copy for the lowest range follows its last row, whatever its id.
    order = Window.partitionBy("home").orderBy("copy", F.desc("doc_id"))
    return (dealt.withColumn("after", F.lead(F.struct("text", "sketch")).over(order))
            .filter("copy = 0").drop("copy", "home"))

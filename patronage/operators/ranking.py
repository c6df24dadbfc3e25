"""Global positions, equal-count tiles and exact quantiles without a
single-partition window.

``ntile`` or ``percentile`` over a whole table makes Spark move every row (or
every distinct value) into one task.  Here the rows are range-partitioned on
the sort key by Spark's sampling range partitioner, sorted inside each
partition, and numbered there; the only data that reaches the driver is one
count per partition, which is bounded by the partition count, not the data.
The numbered table is checkpointed before the counts are taken, because
sampled range bounds and partition-local numbering must not change between
the two passes.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import checkpointed

POS_START, POS_END = "_pos_start", "_pos_end"
_PART, _CUM, _W, _OFFSET = "_part", "_cum_in_part", "_weight", "_offset"
_COLUMN = "_column"


def positions(df: DataFrame, order: list[Column], weight: str | None = None
              ) -> tuple[DataFrame, int]:
    """Number rows in the total order ``order``.

    Adds ``_pos_start`` (total weight of all rows ordered before the row, so a
    0-based position for unit weights) and ``_pos_end`` (``_pos_start`` plus
    the row's weight).  ``order`` must make rows unique.  Returns the
    numbered DataFrame and the total weight.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn(_PART, F.spark_partition_id())
    if weight is None:
        first_id = F.shiftleft(F.col(_PART).cast("long"), 33)
        ranged = (ranged.withColumn(_W, F.lit(1).cast("long"))
                  .withColumn(_CUM, F.monotonically_increasing_id() - first_id + 1))
    else:
        ranged = ranged.withColumn(_W, F.col(weight).cast("long"))
        schema = T.StructType(ranged.schema.fields + [T.StructField(_CUM, T.LongType())])
        w_col, cum_col = _W, _CUM

        def running_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Running sum of the weights over one sorted partition.  Defined
            # here so it is shipped by value to the Python workers.
            total = 0
            for batch in batches:
                cum = pc.add(pc.cumulative_sum(batch.column(w_col)), total)
                if len(cum):
                    total = cum[-1].as_py()
                yield pa.RecordBatch.from_arrays([*batch.columns, cum], names=[*batch.schema.names, cum_col])

        ranged = ranged.mapInArrow(running_weights, schema)
    ranged = checkpointed(ranged)

    # One row per partition: safe to bring to the driver.
    totals = dict(ranged.groupBy(_PART).agg(F.max(_CUM)).collect())
    offsets, running = [], 0
    for part in sorted(totals):
        offsets.append((part, running))
        running += int(totals[part])
    offsets = df.sparkSession.createDataFrame(offsets, f"{_PART} int, {_OFFSET} long")
    numbered = (ranged.join(F.broadcast(offsets), _PART)
                .withColumn(POS_END, F.col(_OFFSET) + F.col(_CUM))
                .withColumn(POS_START, F.col(POS_END) - F.col(_W))
                .drop(_PART, _CUM, _W, _OFFSET))
    return numbered, running


def ntile_from_position(pos, n: int, tiles: int) -> Column:
    """Tile 1..tiles of 0-based position ``pos`` among ``n`` rows, with the
    first ``n mod tiles`` tiles one row larger (the SQL NTILE rule)."""
    p = pos if isinstance(pos, Column) else F.col(pos)
    s, r = divmod(n, tiles)
    big = r * (s + 1)
    small_tile = (F.lit(r) + F.floor((p - big) / max(s, 1)) + 1) if s else F.lit(tiles)
    return F.when(p < big, F.floor(p / (s + 1)) + 1).otherwise(small_tile).cast("int")


def add_ntile(df: DataFrame, order: list[Column], out: str, tiles: int = 5) -> DataFrame:
    """Equal-count tile of every row in the total order ``order``."""
    numbered, n = positions(df, order)
    return numbered.withColumn(out, ntile_from_position(POS_START, n, tiles)).drop(POS_START, POS_END)


class QuantileEdges:
    """Exact linearly interpolated quantiles of one column.

    ``edges`` are exact fractions.  ``below`` holds, per edge, a (value,
    inclusive) test equivalent to ``x > edge`` for every value x of the
    column: the interpolated edge lies strictly between two adjacent data
    values, so comparing with the upper one is exact.
    """

    def __init__(self, probs, edges, tests, n):
        self.probs, self.edges, self.tests, self.n = probs, edges, tests, n

    @property
    def distinct(self) -> bool:
        return self.n > 1 and len(set(self.edges)) == len(self.edges)

    def count_below(self, x: Column, which=None) -> Column:
        """Number of edges (among ``which`` indexes) strictly below x."""
        idx = range(len(self.tests)) if which is None else which
        terms = []
        for i in idx:
            value, inclusive = self.tests[i]
            lit = F.lit(value)
            terms.append(F.when((x >= lit) if inclusive else (x > lit), 1).otherwise(0))
        out = F.lit(0)
        for t in terms:
            out = out + t
        return out


def _edges_from_positions(probs, n, value_at):
    edges, tests = [], []
    for p in probs:
        pos = Fraction(p) * (n - 1)
        lo, hi = pos.numerator // pos.denominator, -(-pos.numerator // pos.denominator)
        v_lo, v_hi = value_at(lo), value_at(hi)
        frac = pos - lo
        f_lo, f_hi = Fraction(v_lo), Fraction(v_hi)
        edges.append(f_lo + (f_hi - f_lo) * frac)
        if frac == 0 or v_lo == v_hi:
            tests.append((v_lo, False))
        else:
            tests.append((v_hi, True))
    return QuantileEdges(list(probs), edges, tests, n)


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[Fraction]) -> dict[str, QuantileEdges]:
    """Exact quantiles of the non-null values of each column.

    The values of all columns are counted per distinct value (a partial
    aggregation, so hot values cost nothing) and ranked together in one
    distributed pass; only the rows that cover the needed positions are fetched.
    """
    # Every value keeps its own type: one field per column, the others NULL.
    values = [F.struct(F.lit(i).alias(_COLUMN),
                       *[(F.col(c) if c == column else F.lit(None).cast(df.schema[c].dataType)).alias(c)
                         for c in columns])
              for i, column in enumerate(columns)]
    counts = (df.select(F.explode(F.array(*values)).alias("_value")).select("_value.*")
              .filter(" or ".join(f"`{c}` is not null" for c in columns))
              .groupBy(_COLUMN, *columns).count())
    numbered, _ = positions(counts, [F.col(c).asc() for c in [_COLUMN, *columns]], weight="count")
    spans = {r[0]: r[1:] for r in numbered.groupBy(_COLUMN).agg(F.min(POS_START), F.max(POS_END)).collect()}
    needed = F.lit(False)
    for start, end in spans.values():
        for p in probs:
            pos = Fraction(p) * (end - start - 1)
            for k in {pos.numerator // pos.denominator, -(-pos.numerator // pos.denominator)}:
                needed = needed | ((F.col(POS_START) <= start + k) & (F.col(POS_END) > start + k))
    # At most two rows per column and requested probability.
    rows = numbered.filter(needed).collect()

    out = {}
    for i, column in enumerate(columns):
        if i not in spans:
            out[column] = QuantileEdges(probs, [], [], 0)
            continue
        start, end = spans[i]

        def value_at(k):
            return next(r[column] for r in rows if r[POS_START] <= start + k < r[POS_END])
        out[column] = _edges_from_positions(probs, end - start, value_at)
    return out

"""Finds stretches of a text that repeat with a period, such as looping output.

A run of period q is a stretch of words in which words q apart are equal.  It is
at least 12 words and two periods long, so words agree with those q further on
over max(q, 12 - q) places.  Any such overlap holds a whole k-gram from a grid
of places k apart, with k about half the overlap.  For lags of [2k, 4k):

1. the k-grams of the document are indexed, and each one on the grid is paired
   with its other places at such a lag, at most four times as many pairs as
   there are words;
2. each pair is extended along its lag (its diagonal) to both sides;
3. a table of the furthest word covered for each lag drops pairs that lie in a
   stretch found before; pairs within a run whose period divides the lag go too.

Lengths double from level to level until no k-gram repeats.  Names of k-grams are
numbers given to equal pairs of shorter names, so all comparisons are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12  # words of a run
_RUNS = "runs array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal where both values are."""
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


def _seeds(grams: np.ndarray, k: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places on the grid and lags in [least, most) at which their k-gram
    stands again."""
    order = np.argsort(grams, kind="stable")
    width = len(grams) + most + 1
    keys = grams[order] * width + order
    at = np.arange(0, len(grams), k)
    own = grams[at] * width + at
    first, last = np.searchsorted(keys, own + least), np.searchsorted(keys, own + most)
    n = last - first
    places = order[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
    at = np.repeat(at, n)
    return at, places - at


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many first values are equal."""
    done, step = 0, 16
    n = min(len(left), len(right))
    while done < n:
        differ = left[done:min(done + step, n)] != right[done:min(done + step, n)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return n


def _outside(at: np.ndarray, lag: np.ndarray, k: int, least: int, runs: dict) -> np.ndarray:
    """Pairs that do not lie in a run whose short period divides their lag.
    Runs of such periods overlap too little to hold the same pair."""
    end, period = np.zeros(int(at.max()) + 1, np.int64), np.ones(int(at.max()) + 1, np.int64)
    for (a, b), q in runs.items():
        if 2 * q <= least and b - a >= least + k:
            # Overlapping runs share under ``least`` words at their edges.
            old = end[a:b]
            new = old < b
            old[new] = b
            period[a:b][new] = q
    return (at + lag + k > end[at]) | (lag % period[at] != 0)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in word numbers, by start, then
    period."""
    runs: dict[tuple[int, int], int] = {}
    n, k, least, most = len(words), 3, 1, SHORTEST
    if n < SHORTEST:
        return []
    grams = _named(_named(words[:-2], words[1:-1]), words[2:])
    while 2 * least <= n and grams.max() + 1 < len(grams):
        at, lag = _seeds(grams, k, least, most)
        if len(at) and runs:
            keep = _outside(at, lag, k, least, runs)
            at, lag = at[keep], lag[keep]
        order = np.lexsort((at, lag))
        covered = {}
        for i, q in zip(at[order].tolist(), lag[order].tolist()):
            if i < covered.get(q, 0):
                continue
            last = i + k + _agreement(words[i + k:], words[i + q + k:])
            first = i - _agreement(words[:i][::-1], words[q:i + q][::-1])
            covered[q] = last
            if last - first >= max(q, SHORTEST - q):
                runs.setdefault((first, last + q), q)  # the smallest period comes first
        if len(grams) <= k:
            break
        grams = _named(grams[:-k], grams[k:])
        k, least, most = 2 * k, most, 2 * most
    return sorted(((a, b - a, q) for (a, b), q in runs.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words: list[bytes], runs) -> str:
    """The text with the first period of each run only."""
    edge = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    covered = (np.cumsum(edge)[:-1] > 0).tolist()
    return b" ".join(w for w, c in zip(words, covered) if not c).decode()


def _scan(batches):
    for batch in batches:
        sizes, found, texts = [], [], []
        for text in batch.column(1):
            words = (text.as_py() or "").encode().split()  # at the space and 9-13
            number: dict[bytes, int] = {}
            runs = find_runs(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)))
            sizes.append(len(words))
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            texts.append(_collapsed(words, runs) if runs else b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(_RUN)), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs(doc_id, text)``, and its text without them.

    Words are split at the space and the control characters 9 to 13.  ``runs``
    lists start (a word number from 0), length and smallest period, by start,
    then period; ``collapsed`` joins the words by one space and keeps the first
    period of each run.  A null or empty text has no words and no runs.  Rows are
    independent: repeated rows and null ids come back as they are.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, f"doc_id long, n_words long, {_RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the longest run (ties: smallest start, then period), how
    often its period fits, and digests of all runs and of the collapsed text."""
    best = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    period = -F.col("best.period")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), period.alias("period"),
        F.floor(F.lit(1000) * F.col("best.length") / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

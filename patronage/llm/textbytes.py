"""Words and word hashes of many texts at once, as numpy arrays.

Tasks receive texts as Arrow columns.  Their UTF-8 bytes are hashed with one
running sum over a whole block of rows, so no Python object is made for a word.
Words are runs of bytes other than the space and the control characters 9-13.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18  # numpy needs dozens of 8-byte arrays of this length
LONG = 256              # bytes; longer words could share a sum by design
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def as_lower(table: np.ndarray) -> np.ndarray:
    """The table with A-Z valued as a-z."""
    table = table.copy()
    table[65:91] = table[97:123]
    return table


_LOWER = as_lower(_BYTE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd number and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        for key, base in (("up", _PRIME), ("down", _INVERSE)):
            steps = np.full(n, base)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def digest(value: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(value, digest_size=8).digest(), "little")


def running(values: np.ndarray) -> np.ndarray:
    """Sums from which ``between`` hashes any stretch of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][:-1], out=sums[1:])
    return sums


def between(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the values from ``first`` to before ``last``."""
    return mix((sums[last] - sums[first]) * powers(len(sums))[1][first])


class Words:
    """Words of consecutive texts: byte spans, hashes, and ``of``, where text
    i has words of[i] to of[i + 1]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        inside = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
        after = np.concatenate((inside[1:], [False])) & ~cut[1:]
        self.first = np.flatnonzero(inside & ~before)
        self.last = np.flatnonzero(inside & ~after) + 1
        self.of = np.searchsorted(self.first, bounds)
        self.hashes = between(running((_LOWER if lower else _BYTE)[data]), self.first, self.last)
        for i in np.flatnonzero(self.last - self.first > LONG):
            word = data[self.first[i]:self.last[i]].tobytes()
            self.hashes[i] = digest(word.lower() if lower else word)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES):
    """Splits a string column to blocks of about ``limit`` bytes; a longer
    text is a block of its own.  Yields the first row, the bytes and the rows'
    bounds in them.  A null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of ``size`` consecutive words; all
    words of a shorter text are one shingle."""
    sums = running(words.hashes)
    n = len(words.hashes)
    grams = between(sums, np.arange(max(0, n - size + 1)), np.arange(size, max(size, n + 1)))
    out = []
    for a, b in zip(words.of[:-1], words.of[1:]):
        if 0 < b - a < size:
            out.append(between(sums, np.array([a]), np.array([b])))
        else:
            out.append(np.unique(grams[a:max(a, b - size + 1)]))
    return out

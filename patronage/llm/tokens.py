"""Byte-level BPE encoding of many texts, equal to the tokenizers library's.

Encoding splits a text to pieces (a word with the space before it, a number,
a run of signs or of white space) and merges bytes inside each piece only.
``PieceEncoder`` finds the pieces of a block of texts with array operations and
asks the library for each different piece once.

``ChunkEncoder`` reuses whole chunks.  A rolling hash cuts texts where their
content says so, hence a passage that many documents share yields the same
chunks in each, and a chunk is encoded once.  A cut may fall inside a token, so
both sides of a join are encoded anew out to the nearest place where a token
must begin whatever stands around it: white space after another character.
From there on the tokens of the chunk and of the whole text agree.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from patronage.llm.textbytes import LONG, between, blocks, digest, running

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES, CACHED_TOKENS = 1_500_000, 40_000_000  # that a Python worker keeps


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def _expand(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes of consecutive stretches: first[i] and the next length[i] - 1."""
    ends = np.cumsum(length)
    return np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


def piece_starts(points: np.ndarray, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts given as code points."""
    n = len(points)
    start = np.zeros(n + 4, bool)
    start[1:n] = kinds[1:] != kinds[:-1]
    edge = np.zeros(n + 4, bool)
    edge[bounds] = True
    start |= edge
    # The last white space before a word stands alone; a plain space joins the word.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:n])
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    # English endings after an apostrophe.
    for i in np.flatnonzero((points == 39) & start[:n]).tolist():
        tail = "".join(map(chr, points[i + 1:i + 3].tolist()))
        size = 1 if tail[:1] in ("s", "t", "m", "d") else 2 if tail in ("re", "ve", "ll") else 0
        if size and not edge[i + 1:i + 1 + size].any():
            start[i + 1] = False
            start[i + 1 + size] = True
    return np.flatnonzero(start[:n])


class PieceEncoder:
    """Encodes code points; keeps each piece's tokens in an open hash table."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self):
        size = 1 << 22
        self.keys, self.slots = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.first, self.length, self.pieces = np.zeros(size // 2, np.int64), np.zeros(size // 2, np.int64), 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        at, found = (hashes & mask).astype(np.int64), np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        while len(left):
            keys = self.keys[at[left]]
            hit = keys == hashes[left]
            found[left[hit]] = self.slots[at[left[hit]]]
            left = left[~hit & (keys != 0)]
            at[left] = (at[left] + 1) & int(mask)
        return found

    def _add(self, hashes: np.ndarray, pieces: list[str]):
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for y in ids for x in y), np.uint32, int(length.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(len(self.ids) + len(flat), np.uint32)))
        self.ids[self.used:self.used + len(flat)] = flat
        new = np.arange(self.pieces, self.pieces + len(ids))
        self.first[new], self.length[new] = self.used + np.cumsum(length) - length, length
        self.used, self.pieces = self.used + len(flat), self.pieces + len(ids)
        at = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        while len(at):
            free = self.keys[at] == 0
            self.keys[at[free]], self.slots[at[free]] = hashes[free], new[free]
            lost = self.keys[at] != hashes  # taken before, or by another new piece
            at, hashes, new = (at[lost] + 1) & (len(self.keys) - 1), hashes[lost], new[lost]

    def encode(self, points: np.ndarray, kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens, and where those of each text begin."""
        if not len(points):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        first = piece_starts(points, kinds, bounds)
        last = np.append(first[1:], len(points))
        hashes = between(running(points + np.uint64(1)), first, last)
        for i in np.flatnonzero(last - first > LONG):
            hashes[i] = digest(points[first[i]:last[i]].tobytes())
        hashes |= np.uint64(1)
        if self.pieces > CACHED_PIECES:
            self.clear()
        found = self._find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, where = np.unique(hashes[missing], return_index=True)
            for part in range(0, len(new), 1 << 19):
                at = missing[where[part:part + (1 << 19)]]
                self._add(new[part:part + (1 << 19)], [
                    points[a:b].astype("<u4").tobytes().decode("utf-32-le") for a, b in zip(first[at], last[at])])
            found[missing] = self._find(hashes[missing])
        length = self.length[found]
        tokens = self.ids[_expand(self.first[found], length)]
        ends = np.concatenate(([0], np.cumsum(length)))
        return tokens, ends[np.searchsorted(first, bounds)]

    def whole(self, text: str) -> np.ndarray:
        """A text by the library itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


class ChunkEncoder(PieceEncoder):
    """Encodes each chunk of shared content once."""

    SPAN, AVERAGE = 24, 1024  # characters that decide a cut, and between cuts

    def __init__(self, path: str):
        super().__init__(path)
        self.chunks: dict[bytes, np.ndarray] = {}  # by digest
        self.kept = 0

    def encode(self, points, kinds, bounds):
        if self.kept > CACHED_TOKENS:
            self.chunks, self.kept = {}, 0
        n = len(points)
        if not n:
            return super().encode(points, kinds, bounds)
        sums = running(points + np.uint64(1))
        ends = np.arange(min(self.SPAN, n), n)
        cuts = ends[between(sums, ends - min(self.SPAN, n), ends) % np.uint64(self.AVERAGE) == 0]
        # A join reaches from the last sure start before a cut to the next one.
        begins = np.zeros(n + 1, bool)
        begins[1:n] = (kinds[1:] == SPACE) & (kinds[:-1] != SPACE)
        begins[bounds] = True
        sure = np.flatnonzero(begins)
        after = np.searchsorted(sure, cuts, "left")
        begins[:] = False
        for places in (bounds, sure[after], sure[np.maximum(after - 1, 0)]):
            begins[places] = True
        marks = np.flatnonzero(begins)
        first, last = marks[:-1], marks[1:]
        joins = np.zeros(n + 1, bool)
        joins[sure[np.maximum(after - 1, 0)]] = True
        text = points.astype(np.uint32)
        keys = [hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in zip(first.tolist(), last.tolist())]
        is_join = joins[first].tolist()
        fresh, new = [], set()
        for i, key in enumerate(keys):
            if is_join[i] or key not in self.chunks and key not in new:
                fresh.append(i)
                if not is_join[i]:
                    new.add(key)
        fresh = np.array(fresh, np.int64)
        length = last[fresh] - first[fresh]
        chosen = _expand(first[fresh], length)
        tokens, starts = super().encode(points[chosen], kinds[chosen], np.concatenate(([0], np.cumsum(length))))
        own = {}
        for i, a, b in zip(fresh.tolist(), starts[:-1].tolist(), starts[1:].tolist()):
            if is_join[i]:
                own[i] = tokens[a:b]
            else:
                self.chunks[keys[i]] = tokens[a:b].astype(np.uint16) if self.tokenizer.get_vocab_size() < 1 << 16 else tokens[a:b].copy()
                self.kept += b - a
        parts = [own[i] if i in own else self.chunks[key] for i, key in enumerate(keys)]
        ends = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        return (np.concatenate(parts).astype(np.uint32) if parts else tokens), ends[np.searchsorted(first, bounds)]


@lru_cache(2)
def encoder(kind: type, path: str) -> PieceEncoder:
    """One for each Python worker, so later tasks reuse its pieces."""
    return kind(path)


def encoded(texts: pa.Array, kind: type, path: str):
    """Yields row numbers and tokens of every text of a column; null is empty."""
    coder = encoder(kind, path)
    special = [s.encode() for s in coder.special]
    for row, data, bounds in blocks(texts):
        raw = data.tobytes()
        points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[bounds]
        tokens, starts = coder.encode(points.astype(np.uint64), _classes()[points], at)
        whole = any(s in raw for s in special)  # such a text goes to the library
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            text = raw[bounds[i]:bounds[i + 1]] if whole else b""
            yield row + i, coder.whole(text.decode()) if whole and any(s in text for s in special) else tokens[a:b]


class Decoder:
    """Bytes of token ids, special tokens included."""

    def __init__(self, tokenizer):
        # Visible Latin-1 characters stand for their own byte, and the ones
        # from 256 on for the other bytes in order.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        words = {i: bytes(map(byte.__getitem__, t)) for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        words |= {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        words = [words.get(i, b"") for i in range(max(words) + 1)]
        self.bytes = np.frombuffer(b"".join(words), np.uint8)
        self.length = np.array([len(w) for w in words])
        self.first = np.cumsum(self.length) - self.length

    def __call__(self, ids: np.ndarray) -> bytes:
        return self.bytes[_expand(self.first[ids], self.length[ids])].tobytes()


@lru_cache(2)
def decoder(path: str) -> Decoder:
    return Decoder(encoder(ChunkEncoder, path).tokenizer)


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, tokens)`` of every row of ``docs(doc_id, text)``; tokens are
    little-endian unsigned 32-bit ids in one binary value.  Null texts are
    empty, and repeated rows give repeated results."""
    path = vocabulary or default_vocabulary()

    def run(batches):
        for batch in batches:
            ids = [t.astype("<u4").tobytes() for _, t in encoded(batch.column(1), ChunkEncoder, path)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens binary")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count and digest of the tokens of every row of ``docs(doc_id, text)``, and
    a digest of the text they decode to.  Tokens are digested where they are
    made, so they do not travel."""
    path = vocabulary or default_vocabulary()

    def run(batches):
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            rows = [(len(t), sha(t.astype("<u4")), sha(decoder(path)(t).decode(errors="replace").encode()))
                    for _, t in encoded(batch.column(1), ChunkEncoder, path)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string())))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))

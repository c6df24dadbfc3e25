"""Packing: whole documents, gapless sequences, and few of them."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from patronage.llm import packing
from patronage.llm.tokens import default_vocabulary


def fewest(sizes, capacity):
    """Least number of sequences, by trying every subset that holds the first piece."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    return 1 + min(fewest([s for i, s in enumerate(rest) if i not in chosen], capacity)
                   for k in range(len(rest) + 1) for chosen in combinations(range(len(rest)), k)
                   if first + sum(rest[i] for i in chosen) <= capacity)


def test_reduction_keeps_a_best_packing():
    rng = random.Random(4)
    for _ in range(60):
        sizes = [rng.randrange(1, 21) for _ in range(7)]
        left = {s: sizes.count(s) for s in sizes}
        fixed = packing.reduce_dominated(left, 20)
        rest = [s for s, n in left.items() for _ in range(n)]
        assert sum(n for _, n in fixed) + fewest(rest, 20) == fewest(sizes, 20)


def test_plans_hold_every_piece_once():
    rng = random.Random(5)
    for scale in (1, 1000):
        lengths = {rng.randrange(1, 2049): rng.randrange(1, 40) * scale for _ in range(400)}
        filled, seen = 0, defaultdict(int)
        for size, first, n, _, offset in packing.plan(lengths):
            assert first == seen[size] and offset + size <= 2048
            seen[size] += n
            filled += size * n
        assert seen == lengths
        used = max(s + n for _, _, n, s, _ in packing.plan(lengths))
        alone = sum(n for size, n in lengths.items() if size > 1024)  # no two of them fit together
        assert used <= max(filled / 2048, alone) * 1.06 + 1


def test_pieces_rebuild_their_documents(spark):
    texts = [None, "", "a b c", "word " * 5000, "x y " * 1024, "z"] + [f"text {i} " * (i * 7) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS length").repartition(4)
    library, pieces, sequences = Tokenizer.from_file(default_vocabulary()), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (k, at, zlib.crc32(ids[at:at + length].tobytes()))
            assert k == 0 or length == 2048
            at += length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack(docs.limit(0)).count() == 0

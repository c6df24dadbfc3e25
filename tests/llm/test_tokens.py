"""Encoding against the tokenizers library, on made-up and random texts."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from patronage.llm import tokens
from tests.conftest import data_root

# Made up: apostrophes, white space of many kinds, signs, special tokens.
ODD = [None, "", " ", "\n", "  a", "a  ", "a \n b", "it's we'll 's 'sx ''s \n's can't've I'M 're're x'l 'l l'", "a b   c",
       "<|endoftext|>", "a <|endoftext|> b", "é1²३x_y--z  -- 3.14", "🙂🙂 👩‍👩‍👧 \x00\x1c\x1f", "a" * 5000, " " * 3000, "日本語 テキスト", "'"]


@pytest.mark.parametrize("kind", [tokens.PieceEncoder, tokens.ChunkEncoder])
def test_equals_the_library(kind):
    path = tokens.default_vocabulary()
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(" \n\t'’srtelvmd.,-1½aé ß　𝒳") for _ in range(rng.randrange(300))) for _ in range(2000)]
    shared = pq.read_table(os.path.join(data_root("sf0.001"), "documents.parquet"))["text"].to_pylist()
    texts += shared + [s[7:] + " " + t for s, t in zip(shared, shared[1:])]
    for _ in range(2):  # the second time from the cache
        found = [ids for _, ids in tokens.encoded(pa.array(texts), kind, path)]
        assert len(found) == len(texts)
        for text, ids in zip(texts, found):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_digests(spark):
    library = Tokenizer.from_file(tokens.default_vocabulary())
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").selectExpr("*", "1 AS tokens")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    got = {r.doc_id: r for r in tokens.token_digests(docs).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(got[i]) == (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode()))
    whole = {r.doc_id: bytes(r.tokens) for r in tokens.encode_texts(docs).collect()}
    assert {i: sha(ids) for i, ids in whole.items()} == {i: r.ids_sha256 for i, r in got.items()}
    assert tokens.token_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind", [tokens.PieceEncoder, tokens.ChunkEncoder])
def test_long_words_with_equal_sums(kind):
    """Words of a and b in Thue-Morse order: sums of powers cannot tell them apart."""
    order = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[x] for x in order), "".join("ba"[x] for x in order)]
    library = Tokenizer.from_file(tokens.default_vocabulary())
    found = [ids.tolist() for _, ids in tokens.encoded(pa.array(texts), kind, tokens.default_vocabulary())]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]

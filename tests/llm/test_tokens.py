"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tipoff.llm import bpe, packing

#: Pieces of made-up texts: word ends, case, special tokens, and letters that change when composed or lowered.
PARTS = [*"abceinorstABZ  '\n\t019.,<|>~éßÀΣςσİ中文😀\x1c\x1f\x85\xa0٠½²_-", "é", "'s", "'ll", "the", "ing",
         "<|endoftext|>", "<|startoftext|>"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_vocabulary(spark)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["", "x" * 5000, *("".join(rng.choices(PARTS, k=rng.randint(0, 16))) for _ in range(10_000))]


def test_round_trip_equals_the_library(vocabulary, texts):
    library = Tokenizer.from_str(vocabulary)
    cache, decoder = bpe.codec(vocabulary)
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        ids = bpe.encode_text(text, cache)
        assert ids.tolist() == want, text
        assert decoder.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_joined_encoding_equals_the_library(vocabulary, texts):
    library = Tokenizer.from_str(vocabulary)
    for text, ids in zip(texts, packing.piece_tokenizer(vocabulary).encode(texts)):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT], text


def test_every_token_is_packed_once(spark, vocabulary):
    rng = random.Random(5)
    rows = [(k, None if k == 3 else "word " * rng.choice([0, 1, 20, 300, 700, 5000])) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    pieces = packing.pack_documents(docs, vocabulary).toPandas()
    texts = dict(rows)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*[packing.piece_tokenizer(vocabulary).encode([texts[doc_id] or ""])[0]][0]], "<u4")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)]
    assert pieces.doc_id.nunique() == len(rows)
    sizes = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        sizes.append(own.length.sum())
    assert max(sizes) <= 2048 and sum(n not in packing.TIERS for n in sizes) <= 2
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_step_groups_are_balanced():
    sizes = [2048] * 50 + [1024] * 40 + [512] * 20 + [256] * 9
    groups = packing.step_groups(sizes)
    totals = np.bincount(groups, sizes)
    assert (totals[:-1] == packing.GROUP_TOKENS).all() and totals[-1] <= packing.GROUP_TOKENS

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm.batches import (
    pack_binary_column,
    chunk_batches,
    unpack_binary_column,
)
from sluiceway.llm.words import SPLIT_PUNCTUATION, WordBatch
from tests.llm.corpus import words_of

PARTS = st.sampled_from(
    ["a", "b", "é", " ", "\n", "\0", ",", "\xa0", "a" * 8, "b" * 63]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=12).map("".join), max_size=6)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@given(TEXTS)
@settings(deadline=None)
def test_words_and_ngrams_map_one_to_one_to_hashes(texts):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized = list(map(words_of, texts))
    assert batch.counts.tolist() == list(map(len, tokenized))
    assert_one_to_one(sum(tokenized, []), batch.hashes)
    assert_one_to_one(
        [bigram for words in tokenized for bigram in zip(words, words[1:])],
        batch.grams(2).hashes,
    )
    shingles = [
        tuple(words[n : n + 3])
        for words in tokenized
        for n in range(max(len(words) - 2, 1))
    ]
    assert_one_to_one(shingles, batch.shingles(3)[0])


@given(TEXTS)
@settings(deadline=None)
def test_split_punctuation_produces_separate_tokens(texts):
    tokens = [
        token for text in texts for token in re.findall(r",+|[^, \n]+", text or "")
    ]
    assert_one_to_one(
        tokens, WordBatch(pa.array(texts, pa.string()), SPLIT_PUNCTUATION).hashes
    )


def test_chunks_preserve_rows_and_exceed_size_limit_by_at_most_one_text():
    texts = ["a" * n for n in (3, 0, 25, 4, 4, 4, 4)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) <= 10 for chunk in chunks)


def test_binary_column_pack_unpack_round_trip():
    values, offsets = unpack_binary_column(
        pack_binary_column(np.arange(5, dtype=np.uint32), np.array([0, 1, 1, 5]))[1:],
        "u4",
    )
    assert values.tolist() == [1, 2, 3, 4] and offsets.tolist() == [0, 0, 4]

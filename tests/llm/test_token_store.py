from __future__ import annotations

import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from sluiceway.llm import tokens
from sluiceway.llm.direct_codes import Shard, write_shard
from sluiceway.llm.queries import (
    PACKING_VOCABULARY,
    STORE_VOCABULARY,
    stored_token_digests,
)
from sluiceway.llm.token_store import read_token_store, lookup_tokens, write_token_store
from sluiceway.llm.tokens import Encoder, get_tokenizer_path
from tests.comparing import assert_rows, collect_rows, read_table_rows
from tests.llm.corpus import documents, make_edge_case_rows
from tests.made_up import TEXT_FRAGMENTS, random_text

TOKENIZER_FILE = get_tokenizer_path(STORE_VOCABULARY)


def encode_full_texts(tokenizer, texts, end_id):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def serialize_shard(ids):
    sink = pa.BufferOutputStream()
    write_shard(sink, pa.array([None, 5]), np.array([0, 1, len(ids)]), ids)
    return sink.getvalue()


@pytest.mark.parametrize(
    "name", [STORE_VOCABULARY, PACKING_VOCABULARY, "with a prefix"]
)
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(name) if name.endswith("json") else TOKENIZER_FILE
    )
    if name == "with a prefix":
        tokenizer.normalizer = normalizers.Prepend("x")
    rng = random.Random(3)
    encoder = Encoder(tokenizer.to_str(), end_id=9)
    fragments = [*TEXT_FRAGMENTS, *" " * 8, *"\n\n\n..?!×÷aé\u0301\u2003\u1680"]
    fragments += ["'s", "Σ ", "<|endoftext|>"]
    for _ in range(3):
        texts = [None, "", *(random_text(rng, fragments, 16) for _ in range(2000))]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == encode_full_texts(tokenizer, texts, 9)


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_shard_supports_random_access(distinct):
    rng = np.random.default_rng(4)
    ranks = np.append(np.arange(distinct), rng.zipf(1.3, 3000) % distinct)
    ids = (2**32 - 1 - rng.permutation(ranks)).astype(np.uint32)
    shard = Shard(pa.BufferReader(serialize_shard(ids)))
    positions = [0, 511, 512, len(ids) - 1, *rng.integers(len(ids), size=2000).tolist()]
    assert [shard[pos] for pos in positions] == ids[positions].tolist()
    assert np.array_equal(shard.all_ids(), ids) and shard.documents()[
        0
    ].to_pylist() == [None, 5]
    with pytest.raises(IndexError):
        shard[len(ids)]


def test_single_token_lookup_reads_few_bytes():
    class ByteCountingReader(pa.BufferReader):
        total = 0

        def read_at(self, n_bytes, offset):
            self.total += n_bytes
            return super().read_at(n_bytes, offset)

    ids = (np.random.default_rng(5).zipf(1.2, 500_000) % 50_000).astype(np.uint32)
    shard = Shard(reader := ByteCountingReader(serialize_shard(ids)))
    assert shard[int(ids.argmax())] == ids.max()
    assert reader.total < 200 and reader.size() < 2 * len(ids)


def test_rejects_truncated_shard():
    serialized = serialize_shard(np.arange(600, dtype=np.uint32))
    for truncated in (serialized[:-8], serialized[8:], serialized[:10]):
        with pytest.raises(ValueError):
            Shard(pa.BufferReader(truncated))


def test_edge_case_rows_round_trip_in_order(strained, tmp_path):
    rows = make_edge_case_rows(long_words=20_000)
    store_dir = str(tmp_path / "a store")
    write_token_store(
        documents(strained, rows), store_dir, TOKENIZER_FILE, end_id=1, shard_tokens=300
    )
    # Simulate an orphaned partial shard from a failed task attempt.
    Path(store_dir, "0000000-00000-lost.dac").write_bytes(b"SLW")
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    ids = encode_full_texts(
        Tokenizer.from_file(TOKENIZER_FILE), [text for _, text in rows], 1
    )
    offsets = [0, *accumulate(map(len, ids))]
    expected = [
        (row[0], pos, len(token_ids), ids_to_bytes(token_ids))
        for row, pos, token_ids in zip(rows, offsets, ids)
    ]
    assert_rows(read_token_store(strained, store_dir), expected)

    token_by_position = dict(
        enumerate(token for token_ids in ids for token in token_ids)
    )
    positions = [
        None,
        -1,
        2**40,
        7,
        7,
        *offsets,
        *range(0, len(token_by_position), 997),
    ]
    positions_df = strained.createDataFrame(
        [(pos,) for pos in positions], "position long"
    )
    assert_rows(
        lookup_tokens(positions_df, store_dir),
        [(pos, token_by_position.get(pos)) for pos in positions],
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(strained, rows), store_dir, TOKENIZER_FILE, end_id=1
        )


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path / "store"), TOKENIZER_FILE, end_id=1
    )
    assert not collect_rows(read_token_store(spark, str(tmp_path / "store")))


def test_digests_match_tokenizer_output(spark, small_dir):
    docs = sorted(
        read_table_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    ids = encode_full_texts(
        Tokenizer.from_file(TOKENIZER_FILE), [doc["text"] for doc in docs], 1
    )
    entries = zip(docs, [0, *accumulate(map(len, ids))], ids)
    expected = [
        (doc["doc_id"], pos, len(token_ids), zlib.crc32(ids_to_bytes(token_ids)))
        for doc, pos, token_ids in entries
    ]
    assert_rows(stored_token_digests(spark, small_dir), expected)

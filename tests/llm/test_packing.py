from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Tokenizer

from sluiceway.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    plan_bins,
)
from sluiceway.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from sluiceway.llm.queries import PACKING_VOCABULARY, packed_piece_digests
from sluiceway.llm.tokens import get_tokenizer_path
from tests.comparing import assert_rows, collect_rows, read_table_rows
from tests.llm.corpus import documents, make_edge_case_rows
from tests.llm.test_token_store import ids_to_bytes, encode_full_texts

TOKENIZER_FILE = get_tokenizer_path(PACKING_VOCABULARY)


def optimal_bin_count(lengths, capacity):
    @cache
    def find_min_bins_and_load(remaining):
        candidates = []
        for index, length in enumerate(remaining):
            n_bins, load = find_min_bins_and_load(
                remaining[:index] + remaining[index + 1 :]
            )
            fits = load + length <= capacity
            candidates.append((n_bins, load + length) if fits else (n_bins + 1, length))
        return min(candidates, default=(0, capacity))

    return find_min_bins_and_load(tuple(sorted(lengths)))[0]


def greedy_bin_count(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return len(loads)


def assert_valid_packing_plan(plan, histogram, capacity):
    packed_counts = Counter()
    for pattern, n_bins in plan.items():
        assert (
            n_bins > 0 and sum(length * count for length, count in pattern) <= capacity
        )
        for length, count in pattern:
            packed_counts[length] += count * n_bins
    assert packed_counts == histogram


def expected_pieces(rows, capacity):
    encoded_docs = encode_full_texts(
        Tokenizer.from_file(TOKENIZER_FILE), [text for _, text in rows], 2
    )
    for (doc_id, _), token_ids in zip(rows, encoded_docs):
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for piece_index, (start, stop) in enumerate(pairwise(boundaries)):
            yield doc_id, piece_index, start, stop - start, ids_to_bytes(
                token_ids[start:stop]
            )


def collect_validated_sequences(packed_df, capacity):
    """Return each sequence's pieces in order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(
        packed_df.toArrow().to_pylist(), key=lambda piece: piece["offset"]
    ):
        sequences[piece["sequence_id"]].append(piece)
    for pieces in sequences.values():
        *offsets, total = 0, *accumulate(piece["length"] for piece in pieces)
        assert [piece["offset"] for piece in pieces] == offsets and total <= capacity
    return sequences


def test_packs_small_inputs_optimally():
    rng, n_improved = random.Random(1), 0
    for _ in range(300):
        capacity = rng.randint(10, 60)
        lengths = rng.choices(
            range(capacity // 5, capacity * 3 // 5), k=rng.randint(0, 10)
        )
        histogram = Counter(lengths)
        plan = plan_bins(histogram, capacity)
        baseline = best_fit_decreasing(histogram, capacity)
        assert_valid_packing_plan(plan, histogram, capacity)
        assert_valid_packing_plan(baseline, histogram, capacity)
        assert baseline.total() == greedy_bin_count(lengths, capacity)
        lower_bound = bin_count_lower_bound(
            np.bincount(np.array(lengths, int), minlength=capacity + 1)
        )
        assert lower_bound <= plan.total() == optimal_bin_count(lengths, capacity)
        n_improved += plan.total() < baseline.total()
    assert n_improved


def test_plan_uses_fewer_bins_than_best_fit_for_billions_of_items():
    rng = random.Random(2)
    histogram = Counter(
        {length: rng.randint(10**7, 10**8) for length in range(200, 500)}
    )
    plan = plan_bins(histogram, 1024, steps=1000)
    assert_valid_packing_plan(plan, histogram, 1024)
    assert plan.total() < best_fit_decreasing(histogram, 1024).total()


def test_splits_packs_and_assembles_edge_case_rows(strained):
    rows = make_edge_case_rows(long_words=3_000)
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(strained, rows), TOKENIZER_FILE, 2, 64), 64
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(rows, 64))
    expected = [
        (
            sequence_id,
            b"".join(piece["ids"] for piece in pieces),
            [piece["doc_id"] for piece in pieces],
        )
        for sequence_id, pieces in collect_validated_sequences(packed_df, 64).items()
    ]
    assert_rows(assemble_sequences(packed_df).drop("offsets"), expected)


def test_distributes_equal_length_pieces_regardless_of_other_columns(spark):
    length_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN 0 WHEN 2 THEN 11 ELSE 3 + id % 3 DIV 2 END"
    clashing_cols = [
        f"'x' AS {name}"
        for name in ("row", "piece", "lane", "rank", "copies", "offset")
    ]
    packed_df = pack_pieces(
        spark.range(3003).selectExpr("id", f"{length_expr} AS length", *clashing_cols),
        10,
    )
    assert_rows(
        packed_df.filter("sequence_id IS NULL").select("id", "row"),
        zip(range(3), "xxx"),
    )
    assert len(collect_validated_sequences(packed_df.filter("id > 2"), 10)) == 1000


def test_empty_input_produces_no_sequences(spark):
    assert not collect_rows(
        pack_pieces(tokenize_into_pieces(documents(spark, []), TOKENIZER_FILE, 2))
    )


def test_packs_entire_sample_corpus(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 1024)
    ]
    packed_df = packed_piece_digests(spark, small_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert len(collect_validated_sequences(packed_df, 1024)) <= greedy_bin_count(
        [piece[3] for piece in expected], 1024
    )

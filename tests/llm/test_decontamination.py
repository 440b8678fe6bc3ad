from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from sluiceway.llm import decontamination
from sluiceway.llm.decontamination import (
    SeedIndexedText,
    TilingConfig,
    drop_contaminated,
    find_leaks,
    greedy_tiles,
)
from sluiceway.llm.queries import benchmark_contamination
from sluiceway.llm.words import mix64
from tests.comparing import assert_rows, get_query_plan, collect_rows, read_table_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    random_words,
)

WITH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["broadcast", "joined"]
)


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for item_start, doc_start in product(
            range(len(item) - length + 1), range(len(doc) - length + 1)
        ):
            if (
                item[item_start : item_start + length]
                == doc[doc_start : doc_start + length]
            ):
                tiles.append((item_start, doc_start, length))
                item[item_start : item_start + length] = [-1] * length
                doc[doc_start : doc_start + length] = [-2] * length
    return tiles


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_greedy_tiles_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        alphabet, min_match = range(1, rng.randint(2, 4)), rng.randint(1, 4)
        item, doc = (rng.choices(alphabet, k=rng.randint(0, 25)) for _ in range(2))
        hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
        assert greedy_tiles(*hashes, min_match) == brute_force_tiles(
            item, doc, min_match
        )


def test_seed_indexed_tiles_match_brute_force_on_full_text():
    rng = random.Random(4)
    for _ in range(1500):
        alphabet, min_match = range(1, rng.randint(2, 7)), rng.randint(1, 4)
        item, doc = (
            rng.choices(alphabet, k=rng.randint(0, max_length))
            for max_length in (14, 50)
        )
        item_hashes, doc_hashes = (
            mix64(np.array(tokens, np.uint64)) for tokens in (item, doc)
        )
        assert SeedIndexedText(doc_hashes, min_match).tiles(
            item_hashes
        ) == brute_force_tiles(item, doc, min_match)


@pytest.mark.parametrize(
    "opening_words, turn", [(6, 0), (0, 15)], ids=["whole", "reordered"]
)
def test_document_containing_full_benchmark_is_not_rescanned_per_item(
    monkeypatch, opening_words, turn
):
    scanned_lengths = []

    def spy_greedy_tiles(item, doc, min_match):
        scanned_lengths.append(len(doc))
        return greedy_tiles(item, doc, min_match)

    monkeypatch.setattr(decontamination, "greedy_tiles", spy_greedy_tiles)
    items = mix64(np.arange(1, 300 * 40 + 1, dtype=np.uint64)).reshape(300, 40)
    items[:, :opening_words] = items[0, :opening_words]
    doc_hashes = np.roll(items, turn, axis=1).ravel()
    leaks = TilingConfig().leaks(enumerate(items), doc_hashes)
    assert [leak[:2] for leak in leaks] == [
        (1.0, item_id) for item_id in range(len(items))
    ]
    assert sum(scanned_lengths) < 2 * len(doc_hashes)


def test_merges_leaks_across_bundles(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BUNDLE_BYTES", 500)
    rng = random.Random(5)
    items = [(item_id, " ".join(random_words(rng, 20))) for item_id in range(30)]
    docs = documents(
        spark, [(0, " ".join(text for _, text in items)), (1, items[3][1]), (2, "")]
    )
    leaks_df = find_leaks(docs, benchmark(spark, items), broadcast_bytes=0)
    assert_rows(
        leaks_df.select("doc_id", "leaks.item_id"),
        [(0, list(range(30))), (1, [3]), (2, [])],
    )


@WITH_JOIN_STRATEGIES
def test_detects_full_reordered_and_partial_matches(strained, broadcast_bytes):
    rng = random.Random(2)
    item = random_words(rng, 40)
    other_item = random_words(rng, 8)
    filler = random_words(rng, 3)
    fragments = [
        word for start in range(0, 40, 3) for word in [*item[start : start + 3], "and"]
    ]
    cases = {
        0: (filler + item + filler, [(1.0, 7, [(0, 3, 40)])]),
        1: (
            [f"“{word.title().replace('Ss', 'ß')}”," for word in item],
            [(1.0, 7, [(0, 0, 40)])],
        ),
        2: (item[30:] + filler + item[:30], [(1.0, 7, [(0, 13, 30), (30, 0, 10)])]),
        3: (other_item + item[:20], [(0.5, 7, [(0, 8, 20)]), (1.0, None, [(0, 0, 8)])]),
        4: (item[:12] * 3 + item[20:27], []),
        5: (fragments, []),
        6: (item[5:18], [(13 / 40, 7, [(5, 0, 13)])]),
    }
    rows = make_edge_case_rows(long_words=2_000) + [
        (n, " ".join(words)) for n, (words, _) in cases.items()
    ]
    items = [(7, " ".join(item))] * 2 + [
        (None, " ".join(other_item)),
        (8, None),
        (9, ""),
        (10, "same"),
    ]
    docs = documents(strained, rows)
    leaks_df = find_leaks(
        docs, benchmark(strained, items), broadcast_bytes=broadcast_bytes
    )
    assert leaks_df.columns == docs.columns
    results = [(row.doc_id, row.leaks) for row in leaks_df.collect()]
    assert len(results) == len(rows)
    assert all(leaks == cases.get(doc_id, ([], []))[1] for doc_id, leaks in results)


@WITH_JOIN_STRATEGIES
def test_shared_phrase_counts_towards_every_item(spark, broadcast_bytes):
    rng = random.Random(3)
    prefix = random_words(rng, 8)
    items = [prefix + random_words(rng, 12) for _ in range(20)] + [
        prefix + random_words(rng, 2)
    ]
    texts = [prefix, prefix + ["and"] + items[5][12:16], items[5][12:16]]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    leaks_df = find_leaks(
        documents(spark, doc_rows),
        benchmark(spark, item_rows),
        TilingConfig(),
        broadcast_bytes,
    )
    assert_rows(
        leaks_df.select("doc_id", "leaks.item_id"), [(0, [20]), (1, [5, 20]), (2, [])]
    )


def test_drops_only_contaminated_rows_without_shuffle(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, "Same, same, same, same!")])
    )
    assert get_query_plan(clean_df).count("Exchange") == get_query_plan(docs).count(
        "Exchange"
    )
    assert_rows(clean_df, [(*row, *CLASHING_COLUMNS) for row in rows if row[0] != -6])


@WITH_JOIN_STRATEGIES
def test_empty_inputs_produce_no_leaks(spark, broadcast_bytes):
    sample_rows, empty_rows = [(1, "a b c d e")], []
    for doc_rows, item_rows in [
        (sample_rows, empty_rows),
        (empty_rows, sample_rows),
        (sample_rows, [(1, "a b")]),
    ]:
        inputs = documents(spark, doc_rows), benchmark(spark, item_rows)
        clean_df = drop_contaminated(*inputs, broadcast_bytes=broadcast_bytes)
        assert len(collect_rows(clean_df)) == len(doc_rows)


def test_flags_contaminated_documents_in_sample_corpus(spark, medium_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(item["text"]) for item in read_table_rows(medium_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_table_rows(medium_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    results = collect_rows(benchmark_contamination(spark, medium_dir))
    flagged_ids = {doc_id for doc_id, contaminated, *_ in results if contaminated}
    assert (
        len(results) == len(texts)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids - exact_match_ids) <= len(exact_match_ids) // 4

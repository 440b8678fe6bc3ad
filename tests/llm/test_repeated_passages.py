from __future__ import annotations

import random
from itertools import groupby

import duckdb
import pyarrow as pa
import pytest

from sluiceway.llm import repeated_passages
from sluiceway.llm.queries import REPEATED_PASSAGE_DIGESTS_SQL, repeated_passage_digests
from sluiceway.llm.repeated_passages import DIFFERENCE_COVERS, deduplicate_passages
from tests.comparing import assert_rows, get_query_plan, collect_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    random_words,
    words_of,
)


def brute_force_remove_repeats(rows, window):
    def get_sliding_windows(text):
        words = words_of(text)
        return [
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for passage in get_sliding_windows(text):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for pos, passage in enumerate(
            get_sliding_windows(text) if doc_id is not None else []
        ):
            removed.update(
                range(pos, pos + window) if first_doc_ids[passage] < doc_id else []
            )
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        ranges = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), ranges, deduplicated_text


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_detects_single_window_duplicate_at_every_alignment(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows()
    for shift in range(31 * 31):
        passage = random_words(rng, 50)
        for words in (passage, passage, passage[:49]):
            shift, prefix_len = divmod(shift, 31)
            rows.append(
                (
                    len(rows),
                    "\n".join(
                        random_words(rng, prefix_len)
                        + words
                        + random_words(rng, prefix_len % 2)
                    ),
                )
            )
    assert_rows(
        deduplicate_passages(documents(spark, rows)),
        brute_force_remove_repeats(rows, 50),
    )


@pytest.mark.parametrize("window", [1, 6, 12, 50])
def test_duplicates_edits_and_boilerplate_match_brute_force(strained, window):
    rng = random.Random(window)
    rows = make_edge_case_rows(long_words=500)
    original = random_words(rng, 200)
    footer = random_words(rng, 55)
    for doc_id in rng.sample(range(1000), 150):
        repetitive_words = rng.choices(["a", "b"], k=rng.randint(0, 80))
        body = rng.choice(
            [
                original,
                apply_random_edits(rng, original, 2),
                random_words(rng, 30),
                repetitive_words,
            ]
        )
        rows.append((doc_id % 400, " ".join(body + rng.choice([footer, []]))))
    assert_rows(
        deduplicate_passages(documents(strained, rows), window),
        brute_force_remove_repeats(rows, window),
    )


def test_task_emits_frequent_anchor_to_its_group_only_once():
    text = " ".join(random_words(random.Random(2), 20))
    batches = [
        pa.record_batch(
            {
                "doc_id": range(start, start + 50),
                "text": [text] * 50,
                "variant": [0] * 50,
            }
        )
        for start in range(0, 500, 50)
    ]
    emitted = pa.Table.from_batches(
        repeated_passages._emit_anchor_occurrences(batches, window=50, period=31)
    )
    assert len(emitted) == len(emitted["key"].unique()) == 500 and all(
        emitted["settled"].to_pylist()
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(deduplicate_passages(documents(spark, [])))


def test_digests_match_sql_and_texts_are_shuffled_once(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    result_df = repeated_passage_digests(spark, small_dir)
    expected = connection.sql(REPEATED_PASSAGE_DIGESTS_SQL).fetchall()
    assert_rows(map(tuple, result_df.collect()), expected)
    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("ReusedExchange") == 2

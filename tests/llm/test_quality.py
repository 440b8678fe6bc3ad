from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluiceway.llm.quality import PASSAGE_TOKENS, fit_log_ratios, resample
from sluiceway.llm.queries import get_high_quality_doc_ids, read_corpus_table
from tests.comparing import assert_rows, get_query_plan, collect_rows, read_table_rows
from tests.llm.corpus import CLASHING_COLUMNS, documents, make_edge_case_rows, words_of


def make_log_ratios(spark, word, weight):
    """Return log ratios that assign `weight` to the single-word text `word` and weight 1 to "a"."""
    log_ratios = fit_log_ratios(
        documents(spark, [(0, word), (1, "a")]), spark.range(1).toDF("doc_id")
    )
    return (log_ratios > 0) * math.log(weight) / (2 * PASSAGE_TOKENS)


def test_resample_filters_held_out_documents_by_quality(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    train_ids_df = get_high_quality_doc_ids(spark, medium_dir).filter(
        F.col("doc_id") % 2 == 0
    )
    sample = resample(docs_df, fit_log_ratios(docs_df, train_ids_df))
    keep_by_id = dict(collect_rows(sample.decisions().select("doc_id", "keep")))
    held_out = [
        label for label in read_table_rows(medium_dir, "labels") if label["doc_id"] % 2
    ]
    assert (
        np.mean(
            [keep_by_id[label["doc_id"]] for label in held_out if label["quality"] == 1]
        )
        > 0.97
    )
    assert (
        np.mean(
            [keep_by_id[label["doc_id"]] for label in held_out if label["quality"] == 0]
        )
        < 0.03
    )

    sampled_df = sample.apply(docs_df)
    assert_rows(
        sampled_df.select("doc_id"),
        [(doc_id,) for doc_id in keep_by_id if keep_by_id[doc_id]],
    )
    assert "Exchange" not in get_query_plan(sampled_df)


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    sample = resample(docs_df, make_log_ratios(spark, "b", weight=3), size=1000)
    decisions = collect_rows(sample.decisions())
    sampled_rows = [row for row in decisions if row[3]]
    assert sorted(sampled_rows) == sorted(
        sorted(decisions, key=lambda row: row[2])[-1000:]
    )
    assert np.mean([doc_id % 2 for doc_id, *_ in sampled_rows]) == pytest.approx(
        0.75, abs=0.04
    )
    assert {round(math.exp(log_weight), 6) for _, log_weight, *_ in decisions} == {1, 3}


def test_empty_target_keeps_all_non_blank_documents(strained):
    rows = make_edge_case_rows()
    docs_df = documents(strained, rows)
    sampled_df = resample(
        docs_df, fit_log_ratios(docs_df, documents(strained, []))
    ).apply(docs_df)
    assert_rows(
        sampled_df, [(*row, *CLASHING_COLUMNS) for row in rows if words_of(row[1])]
    )


def test_duplicate_rows_tie_and_are_sampled_together(spark):
    docs_df = documents(spark, [(1, "b"), (1, "b"), (2, "a"), (None, "a")])
    log_ratios = make_log_ratios(spark, "b", weight=1e30)
    assert collect_rows(
        resample(docs_df, log_ratios, size=1).apply(docs_df).select("doc_id")
    ) == [(1,), (1,)]
    assert not collect_rows(resample(docs_df, log_ratios, size=0).apply(docs_df))
    assert len(collect_rows(resample(docs_df, log_ratios, size=9).apply(docs_df))) == 4


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert not collect_rows(
        resample(docs_df, fit_log_ratios(docs_df, docs_df)).decisions()
    )

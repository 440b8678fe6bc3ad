"""Check that sketches, samples and models stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

import pytest

from sluiceway.jobs import cleaning, predictions, summaries
from sluiceway.operators.sketches import (
    estimate_distinct,
    estimate_quantiles,
    estimate_frequent_items,
)
from tests.comparing import assert_rows, collect_rows, read_table_rows

MARCH_START = datetime(2024, 3, 1)


def is_within_sampling_tolerance(n_sampled, n_rows, fraction):
    return abs(n_sampled - n_rows * fraction) <= 3 + 5 * math.sqrt(
        n_rows * fraction * (1 - fraction)
    )


def test_approx_distinct_counts_are_within_tolerance(setting):
    accesses = read_table_rows(setting[1], "table_accesses")
    result = collect_rows(summaries.engine_reach_estimates(*setting))
    assert Counter(row[0] for row in result) == Counter(
        {None, *(a["engine_id"] for a in accesses)}
    )
    for engine, count, *estimates in result:
        engine_rows = [row for row in accesses if engine in (None, row["engine_id"])]
        assert count == len(engine_rows)
        for column, estimate in zip(["job_key", "account_id", "table_id"], estimates):
            exact = len({row[column] for row in engine_rows} - {None})
            assert abs(estimate - exact) <= max(0.05 * exact, 2 * bool(exact))


def test_sketches_are_accurate_at_high_cardinality(spark):
    df = spark.range(1_000_000).selectExpr(
        "1 AS key", "if(id % 100 = 0, -1, id) AS item"
    )
    overall = estimate_distinct(df, "key", {"items": "item"}, "rows").first()
    assert overall.items == pytest.approx(990_001, rel=0.05)
    ((item, estimate, total),) = collect_rows(
        estimate_frequent_items(df, "item", 0.004)
    )
    assert (item, total) == (-1, 1_000_000) and abs(estimate - 10_000) < 400


def test_approx_quantiles_are_within_rank_tolerance(setting):
    sizes = defaultdict(list)
    for row in read_table_rows(setting[1], "table_accesses"):
        if row["n_bytes"] is not None:
            sizes[row["engine_id"], row["access_kind"]].append(row["n_bytes"])
    for engine, kind, count, *estimates in collect_rows(
        summaries.access_size_estimates(*setting)
    ):
        sorted_sizes = sorted(sizes.pop((engine, kind)))
        tolerance = 0.001 * count + 1
        assert count == len(sorted_sizes) and estimates == sorted(estimates)
        for quantile, value in zip([0.5, 0.95, 0.99], estimates):
            min_rank = bisect_left(sorted_sizes, value) + 1
            max_rank = bisect_right(sorted_sizes, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not sizes


def test_quantiles_preserve_64_bit_precision(spark, tables):
    access_row = {"engine_id": 1, "access_kind": "read", "n_bytes": 2**53 + 1}
    estimates_df = summaries.access_size_estimates(
        spark, tables(table_accesses=[access_row])
    )
    assert_rows(estimates_df, [(1, "read", 1, *[9007199254740993] * 3)])

    odd_ids_df = spark.range(2**60 + 1, 2**60 + 2_000_000, 2)
    quantiles = {"median": 0.5, "tail": 0.99}
    for quantile, value in zip(
        quantiles.values(), odd_ids_df.agg(*estimate_quantiles("id", quantiles)).first()
    ):
        assert value % 2 and abs((value - 2**60) / 2_000_000 - quantile) < 0.001


def test_stratified_sample_matches_fractions_regardless_of_row_order(
    spark, medium_dir, tables
):
    records = read_table_rows(medium_dir, "job_records")
    distinct_rows = {
        (row["record_id"], row["job_status"], row["take_time"]) for row in records
    }
    sample = collect_rows(cleaning.failure_rich_sample(spark, medium_dir))
    assert len(sample) == len(set(sample)) and set(sample) <= distinct_rows
    for status, fraction in {"ERROR": 0.5, "FINISH": 0.1, "RUNNING": 0.02}.items():
        n_sampled, n_rows = (
            sum(row[1] == status for row in rows) for rows in (sample, distinct_rows)
        )
        assert is_within_sampling_tolerance(n_sampled, n_rows, fraction)
    assert_rows(
        cleaning.failure_rich_sample(spark, tables(job_records=records[::-1])), sample
    )
    assert set(
        collect_rows(cleaning.failure_rich_sample(spark, medium_dir, seed=8))
    ) != set(sample)


def test_split_covers_all_requests_regardless_of_row_order(spark, medium_dir, tables):
    requests = read_table_rows(medium_dir, "instructions")
    split = collect_rows(cleaning.request_split(spark, medium_dir))
    assert sorted(row[0] for row in split) == sorted(
        row["request_id"] for row in requests
    )
    sizes = Counter(row[1] for row in split)
    assert all(
        is_within_sampling_tolerance(sizes[n], len(requests), p)
        for n, p in {1: 0.8, 2: 0.1, 3: 0.1}.items()
    )
    assert_rows(
        cleaning.request_split(spark, tables(instructions=requests[::-1])), split
    )


def test_failure_model_meets_auc_threshold_on_held_out_jobs(spark, medium_dir):
    scored_rows = collect_rows(predictions.failure_chances(spark, medium_dir))
    failed_scores, finished_scores = (
        [p for _, label, p in scored_rows if label is target]
        for target in (True, False)
    )
    assert all(0 <= score <= 1 for score in failed_scores + finished_scores)
    assert (
        fmean((a > b) + (a == b) / 2 for a in failed_scores for b in finished_scores)
        >= 0.70
    )


def test_duration_model_beats_mean_baseline_on_held_out_jobs(spark, medium_dir):
    train_labels = {
        row["record_id"]: math.log1p(row["take_time"])
        for row in read_table_rows(medium_dir, "job_records")
        if row["job_status"] == "FINISH"
        and row["take_time"] >= 0
        and row["start_time"] < MARCH_START
    }
    _, actual, predicted = zip(
        *collect_rows(predictions.expected_durations(spark, medium_dir))
    )
    log_actual = list(map(math.log1p, actual))
    log_predicted = list(map(math.log1p, predicted))
    baseline = [fmean(train_labels.values())] * len(log_actual)
    assert math.dist(log_actual, log_predicted) <= 0.75 * math.dist(
        log_actual, baseline
    )


def job(number, month, status, seconds=0):
    base_record = {
        "record_id": number,
        "job_key": "",
        "start_time": datetime(2024, month, 5),
    }
    return {**base_record, "job_status": status, "take_time": seconds}


@pytest.mark.parametrize(
    ("past", "chance", "seconds"),
    [
        ([], 0.5, 0.0),
        ([job(1, 2, "ERROR")], 1.0, 0.0),
        ([job(1, 2, "FINISH", 9)], 0.0, 9.0),
    ],
)
def test_models_handle_insufficient_training_data(spark, tables, past, chance, seconds):
    data_dir = tables(job_records=[*past, job(2, 3, "FINISH", 4)])
    assert_rows(predictions.failure_chances(spark, data_dir), [(2, False, chance)])
    assert_rows(predictions.expected_durations(spark, data_dir), [(2, 4, seconds)])


def test_failure_model_has_no_target_leakage(spark, awkward_dir, tables):
    flipped_status = {"FINISH": "ERROR", "ERROR": "FINISH"}
    modified_records = [
        (
            {
                **row,
                "job_status": flipped_status.get(row["job_status"], ""),
                "take_time": 1,
                "result_data": "",
            }
            if row["start_time"] >= MARCH_START
            else row
        )
        for row in read_table_rows(awkward_dir, "job_records")
    ]
    before, after = (
        dict(collect_rows(predictions.failure_chances(spark, data_dir).drop("failed")))
        for data_dir in (awkward_dir, tables(job_records=modified_records))
    )
    assert after == pytest.approx(before, abs=1e-9)

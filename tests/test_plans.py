"""Test query plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re

import pytest

from sluiceway.jobs import (
    cleaning,
    custom_code,
    fields,
    ingest,
    matching,
    summaries,
    timelines,
)
from sluiceway.operators.sizing import repartition_if_small
from sluiceway.sources.tables import read_table
from tests.comparing import get_query_plan


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def get_scan_details(df, field_name):
    return re.findall(rf"^{field_name}: (.*)$", get_query_plan(df), re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    jobs_df = cleaning.heavy_user_jobs(spark, small_dir)
    (filters,), (columns,) = get_scan_details(
        jobs_df, "PushedFilters"
    ), get_scan_details(jobs_df, "ReadSchema")
    assert "In(job_status" in filters and "GreaterThanOrEqual(take_time,60)" in filters
    assert "result_data" not in columns


def test_deduplication_does_not_read_unused_columns(spark, small_dir):
    (columns,) = get_scan_details(
        summaries.user_job_totals(spark, small_dir), "ReadSchema"
    )
    assert "instruction" not in columns and "result_data" not in columns


def test_top_n_threshold_is_pushed_down_to_scan(spark, medium_dir):
    (filters,) = get_scan_details(
        cleaning.largest_accesses(spark, medium_dir), "PushedFilters"
    )
    assert "GreaterThanOrEqual(n_bytes" in filters


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (matching.accesses_with_engine, 0),
        (timelines.client_sessions, 1),
        (timelines.slowest_jobs, 2),
        (timelines.access_neighbours, 2),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(spark, small_dir, job, expected):
    assert count_shuffles(job(spark, small_dir)) == expected


@pytest.mark.parametrize("job", [fields.request_variables, ingest.topic_fields])
def test_json_is_validated_only_once(spark, small_dir, job):
    assert get_query_plan(job(spark, small_dir)).count("regexp_replace(") == 1


def test_repartitions_only_inputs_with_too_few_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 1000, numPartitions=parallelism).write.parquet(
        str(tmp_path / "many")
    )
    assert (
        count_shuffles(repartition_if_small(spark.read.parquet(str(tmp_path / "many"))))
        == 0
    )
    assert count_shuffles(repartition_if_small(spark.range(10**12))) == 0
    assert count_shuffles(repartition_if_small(spark.range(1000))) == 1


@pytest.mark.parametrize(
    "job",
    [
        timelines.slowest_jobs,
        timelines.access_neighbours,
        timelines.running_account_usage,
        timelines.client_sessions,
        timelines.engine_peaks,
        timelines.offset_audit,
        summaries.engine_cpu_statistics,
        matching.finished_job_accesses,
        matching.load_during_failures,
        matching.request_progress,
        custom_code.median_access_sizes,
        custom_code.smoothed_durations,
        custom_code.stray_accesses,
    ],
)
def test_hot_keys_are_split_across_partitions(strained, awkward_dir, job):
    assert re.search(
        r"hashpartitioning\(.*_(slice|piece)",
        get_query_plan(job(strained, awkward_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        timelines.slowest_jobs,
        timelines.access_neighbours,
        timelines.running_account_usage,
        timelines.client_sessions,
    ],
)
def test_sliced_windows_scan_source_at_most_twice(
    strained, awkward_dir, monkeypatch, job
):
    scan_count = strained.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    def spy_read_table(*args):
        df = read_table(*args)
        return df.mapInArrow(count_scan, df.schema)

    monkeypatch.setattr(timelines, "read_table", spy_read_table)
    result_df = job(strained, awkward_dir)
    assert (
        result_df.collect()
        and "_slice" in get_query_plan(result_df)
        and scan_count.value == 2
    )

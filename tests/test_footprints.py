"""Test that job footprints are the same with a single shuffle or with pre-aggregation for skew."""

from __future__ import annotations

import re

import pytest

from sluiceway.jobs.summaries import JOB_FOOTPRINTS_SQL, job_footprints
from sluiceway.operators.sizing import get_fine_partition_count
from sluiceway.session import clone_session
from tests.comparing import assert_matches_sql, assert_rows, get_query_plan

COLUMNS = ("access_id", "job_key", "table_id", "partition_spec")


def access_log(tables, rows):
    return tables(table_accesses=[dict(zip(COLUMNS, row)) for row in rows])


def get_shuffle_keys(df):
    exchanges = re.findall(
        r"^Arguments: hashpartitioning\((.*?)\)", get_query_plan(df), re.MULTILINE
    )
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def test_unskewed_jobs_are_shuffled_once(spark, medium_dir):
    assert get_shuffle_keys(job_footprints(spark, medium_dir)) == [["job_key"]]


def test_only_skewed_jobs_are_partitioned_by_access_id(strained, tables):
    rows = [(n, f"job{n}" if n % 5 else "hot", n % 3, "dt=1") for n in range(500)]
    data_dir = access_log(tables, rows * 2)
    footprints_df = job_footprints(strained, data_dir)
    unskewed_shuffle_keys, first_skewed_shuffle_keys, *_ = get_shuffle_keys(
        footprints_df
    )
    assert (
        unskewed_shuffle_keys == ["job_key"]
        and "access_id" in first_skewed_shuffle_keys
    )
    assert_matches_sql(footprints_df, data_dir, JOB_FOOTPRINTS_SQL)


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_handles_nulls_duplicates_and_reused_ids(request, tables, session_name):
    # Synthetic rows, including null and reused IDs that would not appear in a valid log.
    rows = [
        (1, "a", 7, "dt=2"),
        (2, "a", 7, "dt=2"),
        (3, "a", -1, "DT=2"),
        (4, "a", None, "🙂"),
        (5, "a", 3, None),
        (6, "a", None, "～"),
        (7, "reused", 1, "x"),
        (7, "reused", 1, "y"),
        (7, "reused", 1, None),
        (7, "reused", 2, "x"),
        (7, "", 2, ""),
        (8, "bare", None, None),
        (9, None, 1, "x"),
        (None, "no id", 1, "x"),
    ]
    session = request.getfixturevalue(session_name)
    footprints_df = job_footprints(session, access_log(tables, rows * 50))
    shuffles_by_access_id = any(
        "access_id" in keys for keys in get_shuffle_keys(footprints_df)
    )
    assert_rows(
        footprints_df,
        [
            ("a", [-1, 3, 7, 7], ["DT=2", "dt=2", "～", "🙂"]),
            ("reused", [1, 1, 1, 2], ["x", "y"]),
            ("", [2], [""]),
            ("bare", [], []),
            ("no id", [], ["x"]),
        ],
    )
    assert shuffles_by_access_id == (session_name == "strained")


def test_partition_count_scales_with_input_up_to_twice_shuffle_partitions(spark):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "10000"})
    min_count, mid_count, max_count = (
        get_fine_partition_count(session.range(n)) for n in (0, 10**9, 10**12)
    )
    assert (
        2 * spark.sparkContext.defaultParallelism
        == min_count
        < mid_count
        < max_count
        == 20000
    )

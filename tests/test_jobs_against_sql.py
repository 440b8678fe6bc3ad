"""Compare every job that has a reference SQL query against DuckDB's result for that query."""

from __future__ import annotations

import re
import sys

import pytest

from sluiceway.jobs import discover_jobs
from tests.comparing import assert_matches_sql, get_query_plan

# Plan operators that do not scale: all-pairs joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")

JOBS = discover_jobs()
EXPECTED_SQL = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(side_by_side, spark, medium_dir, strained, awkward_dir):
    def compare(name, data):
        session, data_dir = (
            (spark, medium_dir) if data == "supplied" else (strained, awkward_dir)
        )
        result_df = JOBS[name](session, data_dir)
        assert not UNSCALABLE_OPERATORS.search(get_query_plan(result_df))
        assert_matches_sql(result_df, data_dir, EXPECTED_SQL[name])

    return side_by_side(compare)


@pytest.mark.parametrize("name", EXPECTED_SQL)
@pytest.mark.parametrize("data", ["supplied", "awkward"])
def test_job_matches_sql(comparisons, data, name):
    comparisons[data, name].result()

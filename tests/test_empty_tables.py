"""Check that every job runs when all gateway tables are empty."""

from __future__ import annotations

import pytest

from sluiceway.jobs import discover_jobs

JOBS = discover_jobs()

# Global aggregations return rows even on empty input.
SUMMARY_ROW_COUNTS = {"access_log_profile": 4, "engine_reach_estimates": 1}


@pytest.fixture(scope="module")
def results(side_by_side, spark, empty_dir):
    return side_by_side(lambda name: JOBS[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(results, name):
    assert len(results[(name,)].result()) == SUMMARY_ROW_COUNTS.get(name, 0)

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from sluiceway.operators.skew import MIN_SLICE_ROWS_CONF
from sluiceway.session import build_session, clone_session
from tests.made_up import generate_edge_case_tables, write_tables

# Test queries are too short to benefit from the JVM's optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to expose UTC assumptions."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Create a session that forces large-data code paths: no auto-broadcast, and hot keys are split."""
    settings = {
        MIN_SLICE_ROWS_CONF: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["supplied", "awkward"])
def setting(request):
    """Return ``(session, data_dir)``: sample data on ``spark``, or edge cases on ``strained``."""
    fixture_names = (
        ("spark", "medium_dir")
        if request.param == "supplied"
        else ("strained", "awkward_dir")
    )
    return tuple(map(request.getfixturevalue, fixture_names))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes rows as the gateway's tables and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture(scope="module")
def side_by_side(request):
    """Return a runner that checks the module's selected cases concurrently and returns their futures.

    Small jobs leave most cores idle. Running them concurrently also verifies they can share a session.
    """

    def run_concurrently(check):
        selected_items = (
            item for item in request.session.items if item.module is request.module
        )
        cases = [
            item.callspec.params
            for item in selected_items
            if "side_by_side" in item.fixturenames
        ]
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {tuple(case.values()): pool.submit(check, **case) for case in cases}

    return run_concurrently

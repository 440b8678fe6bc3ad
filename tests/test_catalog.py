from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sluiceway.jobs import matching, warehouse
from sluiceway.operators.sizing import is_plain_scan
from sluiceway.session import cut_lineage
from sluiceway.sources import catalog
from sluiceway.sources.buckets import HOT_KEY_COLUMN
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    get_query_plan,
)

FIRST_BATCH = [(1, "a"), (2, "b")]
SECOND_BATCH = [(3, "b"), (4, None), (5, "")]
RESTATED_ROWS = [(1, "a"), (3, "b"), (4, None), (5, None)]


@pytest.fixture
def table(spark):
    return f"{catalog.create_scratch_database(spark, 'test')}.t"


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, "v int, p string")


def test_overwrite_replaces_only_written_partitions(spark, table, frame, tmp_path):
    catalog.create_table(frame(FIRST_BATCH), table, ["p"], location=str(tmp_path / "t"))
    original_files = list_data_files(tmp_path / "t" / "p=a")
    assert_rows(spark.table(table), FIRST_BATCH)
    for _ in range(2):
        catalog.insert(frame(SECOND_BATCH), table, overwrite=True)
        assert_rows(spark.table(table), RESTATED_ROWS)
    assert list_data_files(tmp_path / "t" / "p=a") == original_files
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_derived_rows_are_computed_once_for_count_and_write(spark, table, frame):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(value):
        call_count.add(1)
        return value

    catalog.create_table(frame([]), table, ["p"])
    catalog.insert(
        frame(FIRST_BATCH).select(F.lit(None).alias("v"), count_calls("p").alias("p")),
        table,
    )
    assert call_count.value == len(FIRST_BATCH)
    assert_rows(spark.table(table), [(None, "a"), (None, "b")])


def test_is_plain_scan_accepts_only_deterministic_file_scans(frame):
    materialized_df = cut_lineage(frame(FIRST_BATCH))
    assert is_plain_scan(materialized_df.filter("v > 1").withColumn("p", F.upper("p")))
    derived_dfs = [
        materialized_df.distinct(),
        materialized_df.join(materialized_df, "p"),
        materialized_df.withColumn("v", F.rand()),
    ]
    assert not any(map(is_plain_scan, derived_dfs))


def test_folder_overwrite_replaces_only_written_partitions(spark, frame, tmp_path):
    catalog.insert_into_folder(frame(FIRST_BATCH), str(tmp_path), ["p"])
    catalog.insert_into_folder(
        frame(SECOND_BATCH), str(tmp_path), ["p"], overwrite=True
    )
    assert_rows(spark.read.parquet(str(tmp_path)), RESTATED_ROWS)


def test_create_or_overwrite_keeps_other_partitions_and_returns_only_written_ones(
    spark, table, frame
):
    assert_rows(
        catalog.create_or_overwrite_partitions(frame(FIRST_BATCH), table, ["p"]),
        FIRST_BATCH,
    )
    assert_rows(
        catalog.create_or_overwrite_partitions(frame(SECOND_BATCH), table, ["p"]),
        RESTATED_ROWS[1:],
    )
    assert_rows(spark.table(table), RESTATED_ROWS)


def test_restate_clears_affected_partitions_with_no_remaining_rows(spark, table, frame):
    catalog.create_table(frame([*RESTATED_ROWS, (6, "c")]), table, ["p"])
    catalog.restate(
        frame([(7, "a"), (8, "c")]), table, frame([*RESTATED_ROWS, (0, "new")])
    )
    assert_rows(spark.table(table), [(7, "a"), (6, "c")])
    catalog.restate(frame([]), table, frame(FIRST_BATCH))
    assert_rows(spark.table(table), [(6, "c")])


def test_failed_overwrite_leaves_table_unchanged(spark, table, frame):
    catalog.create_table(frame(FIRST_BATCH), table, ["p"])
    failing_df = frame(SECOND_BATCH).withColumn(
        "v", F.expr("if(v = 5, raise_error('stop'), v)")
    )
    with pytest.raises(Exception, match="stop"):
        catalog.insert(failing_df, table, overwrite=True)
    assert_rows(spark.table(table), FIRST_BATCH)


def test_exceeding_partition_limit_leaves_table_unchanged(spark, table, frame):
    catalog.create_table(frame(FIRST_BATCH), table, ["p"])
    over_limit_df = spark.range(20_001).selectExpr("1 AS v", "string(id) AS p")
    for overwrite in (False, True):
        with pytest.raises(catalog.TooManyPartitions):
            catalog.insert(over_limit_df, table, overwrite)
    assert_rows(spark.table(table), FIRST_BATCH)


def test_null_and_empty_count_as_one_partition(spark, table, frame):
    catalog.create_table(frame(SECOND_BATCH), table, ["p"], max_partitions=2)
    assert_rows(spark.table(table), RESTATED_ROWS[1:])


def test_static_partition_values_fill_leading_partition_columns(spark, table, frame):
    schema = frame([]).withColumn("year", F.lit(0)).schema
    catalog.declare_table(spark, table, schema, ["year", "p"])
    catalog.insert(frame(FIRST_BATCH).select("p", "v"), table, fixed={"year": 2023})
    catalog.insert(frame([(9, "a")]), table, overwrite=True, fixed={"year": 2024})
    assert_rows(spark.table(table), [(1, 2023, "a"), (2, 2023, "b"), (9, 2024, "a")])
    with pytest.raises(ValueError, match="leading"):
        catalog.insert(frame(FIRST_BATCH).toDF("v", "year"), table, fixed={"p": "a"})
    with pytest.raises(ValueError, match="has the columns"):
        catalog.insert(frame(FIRST_BATCH), table)


def test_managed_table_cannot_be_recreated_or_dropped_as_external(table, frame):
    catalog.create_table(frame(FIRST_BATCH), table)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        catalog.create_table(frame(SECOND_BATCH), table)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_external_table(frame([]).sparkSession, table)


def test_dropping_external_table_keeps_data_files(spark, table, frame, tmp_path):
    location = str(tmp_path / "it's here")
    catalog.declare_table(spark, table, frame([]).schema, location=location)
    catalog.insert(frame(FIRST_BATCH), table)
    catalog.drop_external_table(spark, table)
    assert not spark.catalog.tableExists(table)
    assert_rows(spark.read.parquet(location), FIRST_BATCH)


def test_relative_location_resolves_against_working_directory(table, frame, tmp_path):
    catalog.create_table(
        frame(FIRST_BATCH), table, location=os.path.relpath(tmp_path / "t")
    )
    assert list_data_files(tmp_path / "t")


def test_date_range_filter_prunes_partitions(spark, small_dir, tmp_path):
    spark.sql(f"CREATE DATABASE pruning LOCATION '{tmp_path}'")
    weekly_df = warehouse.weekly_engine_volume(spark, small_dir, database="pruning")
    out_of_range_files = [
        name for name in list_data_files(tmp_path) if "log_day=2024-02-1" in name
    ]
    for name in out_of_range_files:
        (tmp_path / name).write_text("made-up bytes that no Parquet reader accepts")
    assert out_of_range_files
    assert_matches_sql(weekly_df, small_dir, warehouse.WEEKLY_ENGINE_VOLUME_SQL)


@pytest.mark.parametrize("buckets", [1, 5])
def test_bucketed_tables_join_without_a_shuffle(spark, small_dir, buckets):
    joined_df = matching.record_delays(spark, small_dir, buckets)
    assert "hashpartitioning" not in get_query_plan(
        joined_df
    ) and "SortMergeJoin" in get_query_plan(joined_df)
    assert_matches_sql(joined_df, small_dir, matching.RECORD_DELAYS_SQL)


def test_hot_key_is_isolated_from_regular_buckets(strained, awkward_dir):
    database = catalog.create_scratch_database(strained, "test")
    matching.record_delays(strained, awkward_dir, database=database)
    bucketed_df = strained.table(f"{database}.job_records")
    assert (
        bucketed_df.groupBy("job_key", HOT_KEY_COLUMN)
        .count()
        .orderBy(F.desc("count"))
        .first()[HOT_KEY_COLUMN]
        == 1
    )

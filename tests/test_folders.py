"""Tests for file layout, compaction and upserts, including recovery from interrupted runs."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sluiceway.jobs import changes, warehouse
from sluiceway.sources import layout
from sluiceway.sources.compaction import compact, recover_interrupted_runs
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.tables import read_table
from sluiceway.sources.upserts import KeyedTable
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    get_query_plan,
    collect_rows,
    read_table_rows,
)

FRAGMENTED_SCHEMA = "id long, part string"


def test_each_job_is_written_to_one_of_at_most_sixteen_files(setting, tmp_path):
    listing_df = warehouse.job_log_files(*setting, output=str(tmp_path / "out"))
    file_names = list_data_files(tmp_path / "out")
    rows_by_file = {
        name: pq.read_table(tmp_path / "out" / name).to_pylist() for name in file_names
    }
    row_counts = Counter(
        (row["job_key"], name) for name, rows in rows_by_file.items() for row in rows
    )
    assert len(file_names) <= 16
    assert_rows(
        listing_df, [(key, count, 1, name) for (key, name), count in row_counts.items()]
    )
    source_rows = read_table_rows(setting[1], "job_records")
    output_rows = [
        tuple(row.values()) for rows in rows_by_file.values() for row in rows
    ]
    assert_rows(output_rows, map(dict.values, source_rows))


def test_sorted_write_splits_skewed_key_across_files(spark, tmp_path):
    df = spark.range(1_000_000).selectExpr("if(id % 3 = 0, id, 500000) AS value")
    layout.write_sorted(df, str(tmp_path / "out"), [F.desc("value")])
    file_names = sorted(list_data_files(tmp_path / "out"))
    values_per_file = [
        pq.read_table(tmp_path / "out" / name)["value"].to_pylist()
        for name in file_names
    ]
    values = [value for file_values in values_per_file for value in file_values]
    assert (
        values == sorted(values, reverse=True)
        and max(map(len, values_per_file)) < 500_000
    )
    numbered_df = layout.read_with_row_numbers(spark, str(tmp_path / "out"), df.schema)
    assert sorted(collect_rows(numbered_df)) == list(enumerate(values, 1))


@pytest.fixture
def fragmented(spark, tmp_path):
    table_dir = tmp_path / "some table"
    rows = [(n % 30, part) for n in range(40) for part in ("007", "a b/c%", None)]
    df = spark.createDataFrame(rows, FRAGMENTED_SCHEMA)
    df.repartition(4).write.partitionBy("part").parquet(str(table_dir))
    return table_dir, rows


def stored_rows(spark, table_dir):
    return spark.read.schema(FRAGMENTED_SCHEMA).parquet(str(table_dir))


def test_compacts_only_partitions_with_small_files(spark, fragmented):
    table_dir, rows = fragmented
    spark.range(0, 20_000, numPartitions=2).write.parquet(str(table_dir / "part=large"))
    large_files = list_data_files(table_dir / "part=large")
    report_df = compact(spark, str(table_dir), small_bytes=10_000)
    assert_rows(
        report_df.select("files_before", "files_after"), [(4, 1)] * 3 + [(2, 2)]
    )
    assert list_data_files(table_dir / "part=large") == large_files
    assert_rows(
        stored_rows(spark, table_dir), rows + [(n, "large") for n in range(20_000)]
    )

    compacted_files = list_data_files(table_dir)
    compact(spark, str(table_dir), small_bytes=10_000)
    assert list_data_files(table_dir) == compacted_files


def test_compacts_large_partition_to_target_file_size(spark, tmp_path):
    def get_file_sizes():
        return [(tmp_path / name).stat().st_size for name in list_data_files(tmp_path)]

    df = spark.range(0, 4_000_000, numPartitions=20)
    df.write.parquet(str(tmp_path / "part=a"))
    target_bytes = sum(get_file_sizes()) // 3 + 1
    compact(spark, str(tmp_path), target_bytes=target_bytes)
    assert get_file_sizes() == pytest.approx([target_bytes] * 3, rel=0.25)
    checksum_exprs = ["count(*)", "bit_xor(xxhash64(id))"]
    assert_rows(
        stored_rows(spark, tmp_path).selectExpr(checksum_exprs),
        collect_rows(df.selectExpr(checksum_exprs)),
    )


@pytest.mark.parametrize("moves", [0, 2, 3, 4, 5, 9, 10])
def test_interrupted_compaction_resumes_and_preserves_new_rows(
    spark, fragmented, monkeypatch, moves
):
    table_dir, rows = fragmented
    allowed_moves = iter(range(moves))
    original_move = SharedPath.move_to

    def fail_after_allowed_moves(source, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", fail_after_allowed_moves)
        compact(spark, str(table_dir))
    new_rows = [(99, part) for part in ("007", "a b/c%", None)] if moves != 5 else []
    new_df = spark.createDataFrame(new_rows, FRAGMENTED_SCHEMA)
    new_df.write.mode("append").partitionBy("part").parquet(str(table_dir))

    compact(spark, str(table_dir))
    assert len(list_data_files(table_dir)) == 3
    assert_rows(stored_rows(spark, table_dir), rows + new_rows)


@pytest.mark.parametrize(
    "hard", [False, True], ids=["a rename fails", "the process dies"]
)
def test_failure_between_renames_never_causes_partial_reads(
    spark, fragmented, monkeypatch, hard
):
    table_dir, rows = fragmented
    original_move = SharedPath.move_to
    failed_moves = []

    def fail_before_second_rename(source, target):
        if "/merged/" in str(source) or (hard and failed_moves):
            failed_moves.append(source)
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", fail_before_second_rename)
        compact(spark, str(table_dir))
    if hard:
        with pytest.raises(Exception, match="compaction_unfinished"):
            stored_rows(spark, table_dir).collect()
        recover_interrupted_runs(spark, str(table_dir))
    assert_rows(stored_rows(spark, table_dir), rows)


@pytest.fixture
def keyed(spark, tmp_path):
    """Return a KeyedTable with small-table rewrites disabled, so it behaves like a large table."""
    schema = DataType.fromDDL("id long, version int")
    return KeyedTable(str(tmp_path), schema, ["id"], ["version"], rewrite_below=0)


def test_small_upserts_do_not_rewrite_table(spark, keyed, tmp_path):
    assert keyed.read(spark).isEmpty()
    keyed.merge(spark.range(50_000).withColumn("version", F.lit(1)))
    superseded = keyed.superseded(spark)
    for version in (3, 2, 3):
        keyed.merge(spark.range(2).withColumn("version", F.lit(version)))
    assert keyed.superseded(spark) == superseded
    assert_rows(keyed.read(spark).groupBy("version").count(), [(1, 49_998), (3, 2)])

    keyed.merge(spark.range(60_000).withColumn("version", F.lit(2)))
    assert len(keyed.superseded(spark)) == len(list(tmp_path.iterdir())) - 1
    assert_rows(keyed.read(spark).groupBy("version").count(), [(2, 59_998), (3, 2)])


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_pending_upserts_are_merged_on_read(request, session_name, keyed):
    session = request.getfixturevalue(session_name)
    keyed.merge(session.range(5000).selectExpr("nullif(id, 0) AS id", "2 AS version"))
    superseded = keyed.superseded(session)
    keyed.merge(
        session.sql("VALUES (NULL, 3), (1L, 1), (2L, 3), (-1L, 1) AS load(id, version)")
    )
    expected = dict.fromkeys(range(1, 5000), 2) | {None: 3, 2: 3, -1: 1}
    assert keyed.superseded(session) == superseded
    assert_rows(keyed.read(session), expected.items())


def test_many_small_upserts_do_not_rewrite_or_shuffle_base_table(strained, keyed):
    keyed.merge(strained.range(50_000).withColumn("version", F.lit(0)))
    base_files = set(keyed.read(strained).inputFiles())
    for i in range(100):
        keyed.merge(strained.sql(f"SELECT {i % 40}L AS id, {100 - i} AS version"))
    df = keyed.read(strained)
    assert (
        base_files <= set(df.inputFiles())
        and len(df.inputFiles()) <= len(base_files) + 16
    )
    assert (
        get_query_plan(df).count(") Exchange")
        == get_query_plan(df).count("Bucketed: true")
        == 1
    )
    assert_rows(df, [(n, 100 - n if n < 40 else 0) for n in range(50_000)])


def test_uncommitted_write_is_ignored(spark, keyed, tmp_path):
    keyed.merge(spark.sql("SELECT 1L AS id, 1 AS version"))
    (tmp_path / "0000000002-full").mkdir()
    (tmp_path / "0000000002-full" / "part-0.parquet").write_text(
        "made-up half of a file"
    )
    assert_rows(keyed.read(spark), [(1, 1)])
    keyed.merge(spark.sql("SELECT 1L AS id, 2 AS version"))
    assert_rows(keyed.read(spark), [(1, 2)])


def test_job_upsert_handles_replayed_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "job_records")
    for batch_id in (2, 0, 2, 1):
        batch_df = records_df.filter(F.col("record_id") % 3 == batch_id)
        states_df = changes.upsert_job_records(batch_df, str(tmp_path))
    assert_matches_sql(states_df, awkward_dir, changes.CURRENT_JOB_STATES_SQL)
    quarantine = KeyedTable(
        f"{tmp_path}/quarantine", records_df.schema, ["record_id"], ["logged_at"]
    )
    assert_rows(
        quarantine.read(spark), set(collect_rows(records_df.filter("job_key = ''")))
    )

"""Tests for text table migration, load validation and partition archiving."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sluiceway.sources import catalog, warehouse_text
from sluiceway.sources.gates import (
    ForbiddenConditionRule,
    ForeignKeyRule,
    validate_and_publish_loads,
)
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.retention import archive_partitions
from tests.comparing import assert_rows, list_data_files, collect_rows
from tests.made_up import TEXT_FRAGMENTS, random_text

NESTED_SCHEMA = "at timestamp_ntz, items array<struct<a: string, b: bigint>>, note string, part string"
DAY_ROWS = [(n, day) for n in range(4) for day in ("a +b/%=", None, "m", "z")]


@pytest.fixture
def database(spark):
    return catalog.create_scratch_database(spark, "test")


def test_text_table_is_written_in_hive_text_format(spark, tmp_path):
    row = datetime(2024, 3, 10, 2, 30, 0, 5), [("\x02\\", None), None], "\\N\r\n", "p"
    warehouse_text.write_text_table(
        spark.createDataFrame([row], NESTED_SCHEMA), f"{tmp_path}/t", ["part"]
    )
    (file_name,) = list_data_files(tmp_path / "t" / "part=p")
    expected_fields = [
        "2024-03-10 02:30:00.000005",
        "\\\x02\\\\\x03\\N\x02\\N",
        "\\\\N\\r\\n",
    ]
    assert (tmp_path / "t" / "part=p" / file_name).read_text() == "\x01".join(
        expected_fields
    ) + "\n"


def test_migration_preserves_special_characters(spark, database, tmp_path):
    rng = random.Random(1)

    def generate_text():
        return rng.choice(
            [
                None,
                random_text(rng, [*TEXT_FRAGMENTS, *"\\\x01\x02\x03\x04nrN0123" * 4]),
            ]
        )

    def generate_items():
        return rng.choice(
            [
                None,
                [],
                [{"a": generate_text(), "b": None}],
                [None, {"a": generate_text(), "b": -1}],
            ]
        )

    rows = [
        (None, generate_items(), generate_text(), rng.choice(["007", "a/b", None]))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(rows, NESTED_SCHEMA)
    warehouse_text.write_text_table(df, source_dir := f"{tmp_path}/t", ["part"])
    table = f"{database}.t"
    migrated_df = warehouse_text.migrate_text_table(
        spark, source_dir, df.schema, ["part"], table
    )
    assert_rows(migrated_df, rows)


# These lines are intentionally malformed.
@pytest.mark.parametrize("line", ["1", "1\x012\x013", "x\x012"])
def test_read_fails_on_schema_mismatch(spark, tmp_path, line):
    (tmp_path / "part-0").write_text(line)
    with pytest.raises(Exception, match="not a "):
        schema = DataType.fromDDL("a int, b int")
        warehouse_text.read_text_table(spark, str(tmp_path), schema).collect()


def test_migration_fails_on_row_count_mismatch(spark, database, tmp_path, monkeypatch):
    source_df = spark.createDataFrame(DAY_ROWS, "n int, day string")
    warehouse_text.write_text_table(source_df, source_dir := f"{tmp_path}/t", ["day"])
    original_create_table = catalog.create_table
    monkeypatch.setattr(
        catalog,
        "create_table",
        lambda df, *args: original_create_table(df.limit(15), *args),
    )
    with pytest.raises(warehouse_text.RowCountMismatch, match="'missing_rows': 1"):
        warehouse_text.migrate_text_table(
            spark, source_dir, source_df.schema, ["day"], f"{database}.t"
        )


def test_revalidating_load_does_not_duplicate_rows_across_tables(spark, database):
    rows = [(1, "a"), (2, "a"), (None, "a"), (-1, "a"), (1, None), (9, None)]
    df = spark.createDataFrame(rows, "id long, day string")
    rules = [
        ForbiddenConditionRule("negative", F.col("id") < 0),
        ForeignKeyRule("unknown", "id", spark.range(5)),
    ]
    published_table = f"{database}.published"
    quarantine_table = f"{database}.quarantine"
    invalid_rows = [(-1, ["negative", "unknown"], "a"), (9, ["unknown"], None)]

    validate_and_publish_loads(df, "day", rules, 0.5, published_table, quarantine_table)
    assert_rows(spark.table(quarantine_table), invalid_rows)
    report = validate_and_publish_loads(
        df, "day", rules, 0.25, published_table, quarantine_table
    )
    assert_rows(report, [("a", 4, 1, 1, 1, True), (None, 2, 0, 1, 1, False)])
    assert_rows(spark.table(published_table), rows[:3])
    assert_rows(spark.table(quarantine_table), [*invalid_rows, (1, [], None)])


@pytest.fixture
def live(spark, database):
    df = spark.createDataFrame(DAY_ROWS, "n int, day string").repartition(2, "n")
    df.write.partitionBy("day").saveAsTable(f"{database}.live")
    return f"{database}.live"


def test_expired_partitions_are_appended_to_archive(spark, database, live):
    archive_table = f"{database}.archive"
    is_expired = F.ifnull("day", F.lit("")) < "m"
    retained_files = {
        path
        for path in spark.table(live).inputFiles()
        if "=m/" in path or "=z/" in path
    }
    assert [
        archive_partitions(spark, live, archive_table, is_expired) for _ in range(2)
    ] == [2, 0]
    catalog.insert(spark.createDataFrame([(9, None)], "n int, day string"), live)
    assert archive_partitions(spark, live, archive_table, is_expired) == 1
    assert_rows(
        spark.table(archive_table), [(9, None), *DAY_ROWS[0::4], *DAY_ROWS[1::4]]
    )
    assert_rows(catalog.list_partitions(spark, live), ["m", "z"])
    assert set(spark.table(live).inputFiles()) == retained_files


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, database, live, monkeypatch, moves
):
    archive_table = f"{database}.archive"
    allowed_moves = iter(range(moves))
    original_move = SharedPath.move_to

    def move_with_injected_failure(source, target):
        original_move(source, target)
        if next(allowed_moves, None) is None:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", move_with_injected_failure)
        archive_partitions(spark, live, archive_table, F.lit(True))
    assert_rows(
        collect_rows(spark.table(live)) + collect_rows(spark.table(archive_table)),
        DAY_ROWS,
    )
    archive_partitions(spark, live, archive_table, F.lit(True))
    assert_rows(spark.table(archive_table), DAY_ROWS)


def test_archiving_rejects_incompatible_or_same_table(spark, database, live):
    catalog.create_table(spark.range(1), f"{database}.archive")
    for archive_table in (f"{database}.archive", live.upper()):
        with pytest.raises(ValueError, match="must"):
            archive_partitions(spark, live, archive_table, F.lit(True))

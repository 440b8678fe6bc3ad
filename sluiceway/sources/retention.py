"""Move the expired partitions of a catalog table into an archive table.

A partition's files are renamed into the archive one by one, so no row is read, copied or deleted.
Each file always belongs to exactly one of the two tables, so an interrupted run loses no data and
reruns are idempotent. Both tables must be on the same file system, with atomic file renames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession

from sluiceway.session import make_unique_name
from sluiceway.sources import catalog
from sluiceway.sources.paths import SharedPath

# Archive subdirectory that receives emptied partition directories, with any late-arriving files.
EMPTIED_FOLDERS = "_emptied"


def archive_partitions(
    spark: SparkSession, source_table: str, archive_table: str, is_expired: Column
) -> int:
    """Archive the partitions matching ``is_expired``, a predicate on the partition columns.

    A missing archive table is created with the source table's layout; an existing one keeps its
    data. Returns the number of partitions moved.
    """
    if not spark.catalog.tableExists(archive_table):
        catalog.create_table_like(spark, archive_table, source_table)
    if catalog.get_table_layout(spark, source_table) != catalog.get_table_layout(
        spark, archive_table
    ):
        raise ValueError(
            f"{archive_table} must have the columns, partitions and format of {source_table}"
        )
    if (
        archive_dir := catalog.get_table_location(spark, archive_table)
    ) == catalog.get_table_location(spark, source_table):
        raise ValueError(f"{archive_table} must be another table than {source_table}")
    emptied_root = SharedPath(spark, archive_dir) / EMPTIED_FOLDERS
    num_moved = 0
    try:
        for partition in (
            catalog.list_partitions(spark, source_table)
            .filter(is_expired)
            .toLocalIterator()
        ):
            _move_partition(
                spark, source_table, archive_table, partition.asDict(), emptied_root
            )
            num_moved += 1
    finally:
        for table in (source_table, archive_table):
            spark.catalog.refreshTable(table)
    return num_moved


def _move_partition(
    spark: SparkSession,
    source_table: str,
    archive_table: str,
    partition_values: Mapping[str, object],
    emptied_root: SharedPath,
) -> None:
    spec, spec_args = catalog.partition_spec(partition_values)

    def alter_partition(table: str, action: str) -> None:
        statement = f"ALTER TABLE IDENTIFIER(:name) {action} {spec}"
        spark.sql(statement, args={"name": table, **spec_args})

    alter_partition(archive_table, "ADD IF NOT EXISTS")
    source, target = (
        SharedPath(
            spark, catalog.get_partition_location(spark, table, partition_values)
        )
        for table in (source_table, archive_table)
    )
    for name in source.names():
        name_exists = (target / name).exists()
        (source / name).move_to(
            target / (f"{make_unique_name(name[0])}-{name}" if name_exists else name)
        )
    if source.exists():
        source.move_to(emptied_root / make_unique_name("partition"))
    alter_partition(source_table, "DROP")

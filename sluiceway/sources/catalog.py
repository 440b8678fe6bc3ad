"""Manage catalog tables and path-based datasets with dynamic partitioning."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sluiceway.functions.text import empty_to_null
from sluiceway.operators.joins import skew_join
from sluiceway.operators.sizing import is_plain_scan, get_target_task_bytes
from sluiceway.session import (
    clone_session,
    cut_lineage,
    move_to,
    make_scratch_path,
    make_unique_name,
)
from sluiceway.sources.paths import SharedPath

# Maximum partitions per write. Exceeding it usually indicates the wrong partition column.
MAX_PARTITIONS = 20_000

PLAIN_NAME = re.compile(r"\w+(\.\w+)?", re.ASCII)

# Directory name used for null and empty partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# Enable dynamic partitioning for Spark and Hive tables; overwrite only the partitions written.
DYNAMIC_PARTITION_SETTINGS = {
    OVERWRITE_MODE: "dynamic",
    "hive.exec.dynamic.partition": "true",
    "hive.exec.dynamic.partition.mode": "nonstrict",
    "hive.exec.max.dynamic.partitions": str(MAX_PARTITIONS),
}


class TooManyPartitions(ValueError):
    """Raised before any data is written when a write would exceed the partition limit."""


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for DDL clauses that do not accept parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a per-run database whose managed tables are kept in shared storage."""
    name = make_unique_name(label)
    location = _to_absolute_location(spark, make_scratch_path(spark, label))
    spark.sql(f"CREATE DATABASE {name} LOCATION {quote_sql_string(location)}")
    return name


def declare_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    file_format: str = "parquet",
    bucket_by: Sequence[str] = (),
    buckets: int = 1,
) -> None:
    """Create a table without writing data. The table is external if ``location`` is set.

    Fails if the table already exists.
    """
    columns = schema.toNullable().toDDL()
    clauses = [f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING {file_format}"]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({_format_column_list(partition_by)})")
    if bucket_by:
        clauses.append(
            f"CLUSTERED BY ({_format_column_list(bucket_by)}) INTO {buckets} BUCKETS"
        )
    if location:
        clauses.append(
            f"LOCATION {quote_sql_string(_to_absolute_location(spark, location))}"
        )
    spark.sql(" ".join(clauses), args={"name": name})


def create_table_like(spark: SparkSession, name: str, model: str) -> None:
    """Create an empty managed table with the schema, partitioning and format of ``model``."""
    # CREATE TABLE LIKE does not accept qualified names as parameters.
    if not (PLAIN_NAME.fullmatch(name) and PLAIN_NAME.fullmatch(model)):
        raise ValueError(f"{name!r} and {model!r} must be plain table names")
    spark.sql(f"CREATE TABLE {name} LIKE {model}")


def create_table(
    frame: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    file_format: str = "parquet",
    max_partitions: int = MAX_PARTITIONS,
) -> None:
    """Save ``frame`` as a table, external if ``location`` is set. Fails if the table exists."""
    writer = _prepare_for_write(frame, partition_by, max_partitions).write.format(
        file_format
    )
    if location:
        writer = writer.option(
            "path", _to_absolute_location(frame.sparkSession, location)
        )
    writer.saveAsTable(name, partitionBy=list(partition_by))


def insert(
    frame: DataFrame,
    name: str,
    overwrite: bool = False,
    fixed: Mapping[str, object] | None = None,
    max_partitions: int = MAX_PARTITIONS,
) -> None:
    """Insert rows into a table, matching columns by name.

    ``overwrite`` replaces only the partitions present in ``frame``, or the whole table if it is
    unpartitioned. ``fixed`` supplies static values for leading partition columns that are absent
    from ``frame``.
    """
    spark, fixed = frame.sparkSession, dict(fixed or {})
    schema = spark.table(name).schema
    partition_by = partition_columns(spark, name)
    if set(fixed) != set(partition_by[: len(fixed)]):
        raise ValueError(
            f"fixed values must be for the leading columns of {partition_by}"
        )
    if sorted([*frame.columns, *fixed]) != sorted(schema.names):
        raise ValueError(
            f"{name} has the columns {schema.names}, not {[*frame.columns, *fixed]}"
        )
    static_cols = {
        key: F.lit(value).cast(schema[key].dataType) for key, value in fixed.items()
    }
    aligned_df = frame.withColumns(static_cols).select(*schema.names)
    _prepare_for_write(aligned_df, partition_by, max_partitions).write.insertInto(
        name, overwrite=overwrite
    )
    spark.catalog.refreshTable(name)


def create_or_overwrite_partitions(
    frame: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create a table or overwrite the partitions in ``frame``, then read those partitions back."""
    spark = frame.sparkSession
    # Materialize the input: it is read again after the write, which may modify its sources.
    source_df = cut_lineage(frame) if partition_by else frame
    if spark.catalog.tableExists(name):
        insert(source_df, name, overwrite=True)
    else:
        create_table(source_df, name, partition_by)
    table_df = spark.table(name).select(*frame.columns)
    return (
        _filter_to_partitions(
            table_df, _get_distinct_partitions(source_df, partition_by)
        )
        if partition_by
        else table_df
    )


def restate(rows: DataFrame, name: str, affected: DataFrame) -> None:
    """Overwrite each partition present in ``affected`` with the matching data from ``rows``.

    Affected partitions with no matching rows are truncated. Null is a valid partition value.
    """
    spark = rows.sparkSession
    table_df = spark.table(name)
    partition_by = partition_columns(spark, name)
    affected_partitions = _get_distinct_partitions(affected, partition_by)
    check_partition_count(affected_partitions, partition_by)
    # Observe which partitions are written; the check above bounds the size of the collected set.
    observation = Observation()
    written_metric = F.collect_set(F.struct(*partition_by)).alias("filled")
    restated_df = _rebalance_for_write(
        _filter_to_partitions(rows, affected_partitions).select(*table_df.columns),
        partition_by,
    )
    restated_df.observe(observation, written_metric).write.insertInto(
        name, overwrite=True
    )
    if unwritten_partitions := set(affected_partitions.collect()) - set(
        observation.get["filled"]
    ):
        existing_partitions = _filter_to_partitions(
            list_partitions(spark, name), affected_partitions
        )
        stale_partitions = unwritten_partitions & set(existing_partitions.collect())
        # Truncation is irreversible, so confirm that the source has no rows for these partitions.
        confirmed_empty = existing_partitions.subtract(
            _normalize_partition_values(rows, partition_by).select(*partition_by)
        )
        for partition in stale_partitions and stale_partitions & set(
            confirmed_empty.collect()
        ):
            _truncate_partition(spark, name, partition.asDict())
    spark.catalog.refreshTable(name)


def insert_into_folder(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite: bool = False,
    max_partitions: int = MAX_PARTITIONS,
) -> None:
    """Like ``insert``, but for a partitioned Parquet directory not registered in a catalog."""
    if not partition_by:
        raise ValueError("name at least one partition column")
    prepared_df = _prepare_for_write(frame, partition_by, max_partitions)
    prepared_df.write.parquet(
        path, "overwrite" if overwrite else "append", list(partition_by)
    )


def check_partition_count(
    frame: DataFrame, partition_by: Sequence[str], max_partitions: int = MAX_PARTITIONS
) -> None:
    """Raise ``TooManyPartitions`` if ``frame`` would write more than ``max_partitions``."""
    num_partitions = (
        _normalize_partition_values(frame, partition_by)
        .select(*partition_by)
        .distinct()
        .count()
    )
    if num_partitions > max_partitions:
        raise TooManyPartitions(
            f"{num_partitions} partitions in one write; the limit is {max_partitions}"
        )


def partition_spec(values: Mapping[str, object]) -> tuple[str, dict[str, object]]:
    """Return a parameterized ``PARTITION`` clause and its parameter values."""
    params = {
        f"partition_{index}": value for index, value in enumerate(values.values())
    }
    assignments = ", ".join(
        f"`{column}` = :{param}" for column, param in zip(values, params)
    )
    return f"PARTITION ({assignments})", params


def get_partition_location(
    spark: SparkSession, name: str, values: Mapping[str, object]
) -> str:
    return _describe_table(spark, name, values)["location"]


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return _describe_table(spark, name).get("partition_columns", [])


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return the typed values of the table's registered partitions, including empty ones."""
    schema = spark.table(name).schema
    columns = partition_columns(spark, name)
    path_segments = F.split("partition", "/")

    def parse_value(level: int) -> Column:
        escaped = F.substring_index(path_segments[level], "=", -1)
        decoded = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
        return F.nullif(decoded, F.lit(NULL_PARTITION))

    partitions_df = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", args={"name": name})
    typed_values = [
        parse_value(level).cast(schema[key].dataType)
        for level, key in enumerate(columns)
    ]
    return partitions_df.select(*typed_values).toDF(*columns)


def get_table_layout(spark: SparkSession, name: str) -> dict:
    """Return the metadata that must match for two tables' data files to be interchangeable."""
    metadata = _describe_table(spark, name)
    layout_keys = [
        "provider",
        "serde_library",
        "partition_columns",
        "bucket_columns",
        "num_buckets",
    ]
    return {key: metadata.get(key) for key in layout_keys} | {
        "columns": spark.table(name).dtypes
    }


def get_table_location(spark: SparkSession, name: str) -> str:
    return _describe_table(spark, name)["location"]


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table, keeping its files. Rejects managed tables to prevent data loss."""
    if _describe_table(spark, name)["type"] != "EXTERNAL":
        raise ValueError(f"{name} is not an external table")
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def _truncate_partition(
    spark: SparkSession, name: str, values: Mapping[str, object]
) -> None:
    spec, params = partition_spec(values)
    null_cols = ", ".join(["NULL"] * (len(spark.table(name).columns) - len(values)))
    statement = (
        f"INSERT OVERWRITE IDENTIFIER(:name) {spec} SELECT {null_cols} WHERE false"
    )
    clone_session(spark, {OVERWRITE_MODE: "static"}).sql(
        statement, {"name": name, **params}
    )


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def _to_absolute_location(spark: SparkSession, location: str) -> str:
    """Make ``location`` absolute so the catalog does not resolve it against the warehouse path."""
    return SharedPath(spark, location).absolute()


def _describe_table(
    spark: SparkSession, name: str, partition: Mapping[str, object] | None = None
) -> dict:
    spec, params = partition_spec(partition) if partition else ("", {})
    statement = f"DESCRIBE EXTENDED IDENTIFIER(:name) {spec} AS JSON"
    return json.loads(spark.sql(statement, args={"name": name, **params}).first()[0])


def _normalize_partition_values(
    frame: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Convert empty partition values to null; both share a directory and read back as null."""
    string_cols = [
        key
        for key in partition_by
        if isinstance(frame.schema[key].dataType, StringType)
    ]
    return frame.withColumns({key: empty_to_null(F.col(key)) for key in string_cols})


def _get_distinct_partitions(
    frame: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    return cut_lineage(
        _normalize_partition_values(frame, partition_by)
        .select(*partition_by)
        .distinct()
    )


def _filter_to_partitions(rows: DataFrame, partitions_df: DataFrame) -> DataFrame:
    partition_key = F.struct(*partitions_df.columns).alias("_partition")
    keyed_df = _normalize_partition_values(rows, partitions_df.columns).select(
        "*", partition_key
    )
    matched_df = skew_join(
        keyed_df, partitions_df.select(partition_key), ["_partition"], "left_semi"
    )
    return matched_df.drop("_partition")


def _prepare_for_write(
    frame: DataFrame, partition_by: Sequence[str], max_partitions: int
) -> DataFrame:
    if not partition_by:
        return frame
    # The partition count and the write both read the input, so materialize derived data first.
    source_df = frame if is_plain_scan(frame) else cut_lineage(frame)
    check_partition_count(source_df, partition_by, max_partitions)
    return _rebalance_for_write(
        _normalize_partition_values(source_df, partition_by),
        partition_by,
        max_partitions,
    )


def _rebalance_for_write(
    frame: DataFrame, partition_by: Sequence[str], max_partitions: int = MAX_PARTITIONS
) -> DataFrame:
    """Rebalance rows by the partition columns before writing.

    Small partitions produce a single file, while large ones are split across tasks. The write uses
    a cloned session because ``insertInto`` reads the partition overwrite mode only from the
    session configuration, and the default static mode would truncate the whole table.
    """
    settings = {
        **DYNAMIC_PARTITION_SETTINGS,
        "hive.exec.max.dynamic.partitions": str(max_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            get_target_task_bytes(frame)
        ),
        # File open overhead dominates for small partitions, so spread the write over all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    rebalanced_df = frame.hint("rebalance", *partition_by)
    return move_to(rebalanced_df, clone_session(frame.sparkSession, settings))

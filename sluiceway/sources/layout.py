"""Read and write Parquet datasets whose files are hash-partitioned by key or globally sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.operators.sizing import MAX_TASK_BYTES, estimated_bytes

# File names pad the partition ID to five digits, so they sort in row order up to this many files.
MAX_ORDERED_FILES = 100_000


def write_by_key(df: DataFrame, path: str, keys: Sequence[str], num_files: int) -> None:
    """Write at most ``num_files`` files, with all rows for a given key in the same file."""
    df.repartition(num_files, *keys).write.option("maxRecordsPerFile", 0).parquet(path)


def read_with_file_names(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read rows with their source ``file_name`` and their ``row_index`` within that file."""
    df = spark.read.schema(schema).parquet(path)
    return df.select("*", "_metadata.file_name", "_metadata.row_index")


def write_sorted(df: DataFrame, path: str, order_by: Sequence[Column]) -> None:
    """Write files that are globally sorted by ``order_by`` when read in file name order.

    The files have roughly equal row counts. The source partition ID acts as a final tiebreaker,
    so even a long run of equal sort keys can be split across files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_files = min(
        max(estimated_bytes(df) // MAX_TASK_BYTES, parallelism), MAX_ORDERED_FILES
    )
    tagged_df = df.withColumn("_task", F.spark_partition_id())
    sorted_df = tagged_df.repartitionByRange(
        num_files, *order_by, "_task"
    ).sortWithinPartitions(*order_by)
    sorted_df.drop("_task").write.option("maxRecordsPerFile", 0).parquet(path)


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a sorted dataset and add a 1-based global ``row_no`` without shuffling its rows.

    Only the per-file row counts (at most ``MAX_ORDERED_FILES``) are collected and broadcast.
    """
    df = read_with_file_names(spark, path, schema)
    preceding_files = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        df.groupBy("file_name")
        .count()
        .select(
            "file_name",
            F.zeroifnull(F.sum("count").over(preceding_files)).alias("rows_before"),
        )
    )
    row_no = (F.col("rows_before") + F.col("row_index") + 1).alias("row_no")
    return df.join(F.broadcast(offsets_df), "file_name").select(row_no, *schema.names)

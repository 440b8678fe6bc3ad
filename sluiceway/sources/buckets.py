"""Co-bucketed tables that can be joined repeatedly without a shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.joins import skew_join
from sluiceway.operators.sizing import MAX_TASK_BYTES, estimated_bytes
from sluiceway.operators.skew import HotKeys
from sluiceway.sources.catalog import get_table_location
from sluiceway.sources.paths import SharedPath

HOT_KEY_COLUMN = "hot_key"


def write_cobucketed(
    tables: Mapping[str, DataFrame], join_key: str, num_buckets: int | None = None
) -> None:
    """Create catalog tables with the same bucket count, bucketed and sorted by ``join_key``.

    Each bucket is joined by one task, so a hot key would cause a straggler in every join. Hot-key
    rows go to a dedicated partition in each table, which ``join_cobucketed`` handles separately.
    """
    frames = list(tables.values())
    spark = frames[0].sparkSession
    if num_buckets is None:
        buckets_by_size = math.ceil(sum(map(estimated_bytes, frames)) / MAX_TASK_BYTES)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            max(buckets_by_size, spark.sparkContext.defaultParallelism), max_buckets
        )
    hot_keys = HotKeys.find(
        reduce(DataFrame.union, [frame.select(join_key) for frame in frames]),
        [join_key],
    )
    for name, frame in tables.items():
        # One task per bucket yields one file per bucket; salting spreads hot keys to later tasks.
        partition_id = F.pmod(F.hash(join_key), F.lit(num_buckets)) + F.col("_piece")
        repartitioned_df = (
            hot_keys.scatter(frame, "_piece")
            .repartitionById(num_buckets, partition_id)
            .drop("_piece")
        )
        writer = repartitioned_df.withColumn(
            HOT_KEY_COLUMN, hot_keys.is_hot().cast("int")
        ).write.format("parquet")
        writer.partitionBy(HOT_KEY_COLUMN).bucketBy(num_buckets, join_key).sortBy(
            join_key
        ).saveAsTable(name)


def join_cobucketed(
    spark: SparkSession, left: str, right: str, join_key: str
) -> DataFrame:
    """Inner join two co-bucketed tables, taking shared non-key columns from ``left``."""
    left_df, left_hot_df = _read_regular_and_hot_rows(spark, left)
    right_df, right_hot_df = _read_regular_and_hot_rows(spark, right)
    left_value_cols = set(left_df.columns) - {join_key}
    joined_df = left_df.join(right_df.drop(*left_value_cols).hint("merge"), join_key)
    if left_hot_df is None or right_hot_df is None:
        return joined_df
    return joined_df.unionByName(
        skew_join(left_hot_df, right_hot_df.drop(*left_value_cols), [join_key])
    )


def _read_regular_and_hot_rows(
    spark: SparkSession, name: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return regular and hot-key rows, reading the latter by path to avoid one task per bucket."""
    regular_df = (
        spark.table(name).filter(F.col(HOT_KEY_COLUMN) == 0).drop(HOT_KEY_COLUMN)
    )
    hot_path = (
        SharedPath(spark, get_table_location(spark, name)) / f"{HOT_KEY_COLUMN}=1"
    )
    hot_df = (
        spark.read.schema(regular_df.schema).parquet(str(hot_path))
        if hot_path.exists()
        else None
    )
    return regular_df, hot_df

"""DataFrame size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.numbers import MEBIBYTE

# Typical size of a Parquet row group, the smallest unit that a scan task can read.
ROW_GROUP_BYTES = 128 * MEBIBYTE

MIN_TASK_BYTES = 4 * MEBIBYTE
MAX_TASK_BYTES = 256 * MEBIBYTE


def estimated_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate from file sizes and statistics. Unknown sizes count as huge."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_plain_scan(frame: DataFrame) -> bool:
    """Return whether ``frame`` is a file scan with only deterministic filters and projections."""
    plan = source = frame._jdf.queryExecution().optimizedPlan()
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    return (
        plan.deterministic()
        and source.children().isEmpty()
        and bool(frame.inputFiles())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(frame: DataFrame) -> bool:
    return estimated_bytes(frame) <= get_broadcast_threshold(frame.sparkSession)


def get_target_task_bytes(frame: DataFrame) -> int:
    """Return the target size of a write task: bytes per core, clamped to reasonable file sizes."""
    bytes_per_core = (
        estimated_bytes(frame) // frame.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)


def get_fine_partition_count(frame: DataFrame) -> int:
    """Return a partition count for tasks that buffer their rows in several operators at once.

    Uses twice the session's shuffle partitions, so each task gets half the usual rows. Small
    inputs get fewer partitions, down to two per core.
    """
    spark = frame.sparkSession
    partitions_by_size = max(
        estimated_bytes(frame) // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return 2 * min(
        partitions_by_size, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with at least one file or row group per core is not shuffled.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(frame) >= num_cores * ROW_GROUP_BYTES
        or len(frame.inputFiles()) >= num_cores
    ):
        return frame
    return frame.repartition(num_cores)

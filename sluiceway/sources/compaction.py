"""Compact small files in a partitioned Parquet directory.

Each run stages its compacted files and plan under ``_compaction``, which readers ignore, then
swaps the partition directories one at a time. A swap takes two renames; if the second fails, the
first is rolled back. The partition is missing between the renames, so an invalid partition
directory is placed in the table as a read barrier. It makes Spark readers fail rather than return
incomplete data. After a crash, the barrier remains until ``recover_interrupted_runs`` or the next
compaction runs.

No data is deleted: the original files stay in the run's ``replaced`` directory, where they can be
restored or expired. The file system must support atomic directory renames, as HDFS does.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate, batched
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import MEBIBYTE, ceil_div
from sluiceway.functions.text import substring_before_last
from sluiceway.session import cut_lineage, make_unique_name
from sluiceway.sources.catalog import MAX_PARTITIONS
from sluiceway.sources.paths import SharedPath

# Mean file size below which a partition is compacted, and the approximate output file size.
SMALL_FILE_BYTES = 16 * MEBIBYTE
TARGET_FILE_BYTES = 256 * MEBIBYTE

STAGING_FOLDER = "_compaction"
READ_BARRIER = "compaction_unfinished=run_it_again"

# Shuffle 2^12-row chunks: large enough to preserve compression, small enough to balance file sizes.
RUN_BITS = 12


def compact(
    spark: SparkSession,
    path: str,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions with a mean file size below ``small_bytes``, leaving the rest unchanged.

    Returns one row per partition with ``folder``, ``files_before`` and ``files_after``.
    """
    root = SharedPath(spark, path)
    recover_interrupted_runs(spark, path)
    before_df = cut_lineage(get_partition_sizes(spark, path))
    fragmented_df = before_df.withColumn(
        "wanted", ceil_div(F.col("bytes"), target_bytes)
    ).filter(
        (F.col("bytes") < F.col("files") * small_bytes)
        & (F.col("wanted") < F.col("files"))
    )
    for partitions in batched(fragmented_df.toLocalIterator(), MAX_PARTITIONS):
        run_dir = root / STAGING_FOLDER / make_unique_name("run")
        _write_compacted_files(spark, root, run_dir, partitions)
        _swap_in_compacted_files(root, run_dir)
    after_df = get_partition_sizes(spark, path).select(
        "folder", F.col("files").alias("files_after")
    )
    return before_df.select("folder", F.col("files").alias("files_before")).join(
        after_df, "folder"
    )


def recover_interrupted_runs(spark: SparkSession, path: str) -> None:
    """Complete pending swaps from interrupted runs so the dataset is readable again."""
    root = SharedPath(spark, path)
    for run_name in (root / STAGING_FOLDER).names():
        _swap_in_compacted_files(root, root / STAGING_FOLDER / run_name)


def get_partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per ``folder``, from metadata only."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.groupBy(input_file_folder().alias("folder")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def input_file_folder() -> Column:
    """Return the parent directory URI of each row's input file."""
    return substring_before_last(F.col("_metadata.file_path"), "/")


def _write_compacted_files(
    spark: SparkSession,
    root: SharedPath,
    run_dir: SharedPath,
    partitions: Sequence[Row],
) -> None:
    """Stage compacted files for all partitions in one job, with one task per output file."""
    prefix_length = len(urlsplit(root.uri()).path) + 1
    partition_names = [
        unquote(urlsplit(row.folder).path[prefix_length:]) for row in partitions
    ]
    if not all(partition_names):
        raise ValueError(f"{root} is not a partitioned folder")
    plan = [
        {"partition": name, "stamp": (root / name).stamp()} for name in partition_names
    ]
    offsets = [0, *accumulate(row.wanted for row in partitions)]
    task_ranges_df = spark.createDataFrame(
        pa.table(
            {
                "_folder": [row.folder for row in partitions],
                "_number": range(len(partitions)),
                "_start": offsets[:-1],
                "_wanted": [row.wanted for row in partitions],
            }
        )
    )
    source_df = spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
        *[f"{root}/{name}" for name in partition_names]
    )
    chunk_hash = F.xxhash64(
        "_metadata.file_name", F.shiftright("_metadata.row_index", RUN_BITS)
    )
    assigned_df = source_df.select(
        "*", input_file_folder().alias("_folder"), chunk_hash.alias("_run")
    ).join(F.broadcast(task_ranges_df), "_folder")
    partition_id = (F.col("_start") + F.pmod("_run", "_wanted")).cast("int")
    compacted_df = assigned_df.repartitionById(offsets[-1], partition_id).select(
        *source_df.columns, "_number"
    )
    compacted_df.write.option("maxRecordsPerFile", 0).partitionBy("_number").parquet(
        f"{run_dir}/merged"
    )
    (run_dir / f"{READ_BARRIER}/notice.txt").write_text(
        "Partitions may be missing. Finish the compaction."
    )
    (run_dir / "plan.json").write_text(json.dumps(plan))


def _swap_in_compacted_files(root: SharedPath, run_dir: SharedPath) -> None:
    """Swap a run's compacted files into the dataset. Idempotent and safe to retry at any point."""
    plan_path = run_dir / "plan.json"
    if not plan_path.exists():
        return
    if (run_dir / READ_BARRIER).exists():
        (run_dir / READ_BARRIER).move_to(root / READ_BARRIER)
    for index, entry in enumerate(json.loads(plan_path.read_text())):
        live_dir = root / entry["partition"]
        backup_dir = run_dir / "replaced" / entry["partition"]
        staged_dir = run_dir / "merged" / f"_number={index}"
        if not backup_dir.exists():
            if not live_dir.exists() or live_dir.stamp() != entry["stamp"]:
                continue  # The partition changed after it was read, so the staged files are stale.
            live_dir.move_to(backup_dir)
        if staged_dir.exists() and not live_dir.exists():
            try:
                staged_dir.move_to(live_dir)
            except BaseException:
                backup_dir.move_to(live_dir)
                (root / READ_BARRIER).move_to(run_dir / READ_BARRIER)
                raise
        # If a writer recreated the partition after an interruption, add the staged files to it.
        for file_name in staged_dir.names():
            (staged_dir / file_name).move_to(live_dir / file_name)
    (root / READ_BARRIER).move_to(run_dir / READ_BARRIER)
    plan_path.move_to(run_dir / "done.json")

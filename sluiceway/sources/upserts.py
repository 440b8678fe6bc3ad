"""Upsert into a Parquet dataset that stores the latest row per key."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.numbers import MEBIBYTE
from sluiceway.operators.aggregates import get_latest_per_key
from sluiceway.operators.sizing import fits_broadcast
from sluiceway.session import make_unique_name
from sluiceway.sources import catalog
from sluiceway.sources.paths import SharedPath

# A version is either a snapshot ("full", with its bucket count if bucketed) or a delta ("load").
# A compacted delta also records the version number of the first delta it includes.
VERSION = re.compile(
    r"(?P<number>\d{10})-(?:(?P<full>full)(?:-(?P<buckets>\d+))?|load(?:-(?P<first>\d{10}))?)"
)

MAX_PENDING_LOADS = 16
MAX_PENDING_SHARE = 0.25

# MAX_BUCKETS matches Spark's default bucket limit.
BUCKET_BYTES = 256 * MEBIBYTE
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``keys``: the one with the highest ``order`` of all rows merged.

    This makes merges idempotent and order-independent. To delete a key, merge a tombstone row and
    filter it out on read; the tombstone also suppresses older, late-arriving rows.

    Each write goes to a new version directory and becomes visible once Spark has committed it, so
    an interrupted merge leaves the table unchanged. Concurrent writers are not supported.

    A table under ``rewrite_below`` bytes is rewritten on every merge. A larger one is bucketed by
    key and uses merge-on-read: deltas are stored next to the snapshot and applied without
    shuffling it, and small deltas are compacted as they accumulate. The snapshot is rewritten only
    once the deltas reach a quarter of its size, limiting a rewrite's write amplification to 5x.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    rewrite_below: int = 16 * MEBIBYTE

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch of rows. Columns are matched by name, and missing ones are set to null."""
        spark = updates_df.sparkSession
        aligned_df = updates_df.to(self.schema.toNullable())
        root = SharedPath(spark, self.path)
        versions = _get_active_versions(root)
        if not versions or versions[0].size() < self.rewrite_below:
            new_snapshot = _commit(
                root,
                self._latest(self._rows(spark, versions).union(aligned_df)),
                "full",
            )
            if new_snapshot.size() >= self.rewrite_below:
                self._rewrite(spark, root, [new_snapshot])
            return
        snapshot, *deltas = *versions, _commit(root, self._latest(aligned_df), "load")
        sizes = [delta.size() for delta in deltas]
        if sum(sizes) >= MAX_PENDING_SHARE * snapshot.size():
            self._rewrite(spark, root, [snapshot, *deltas])
        elif len(deltas) > MAX_PENDING_LOADS:
            # To limit write amplification, compact an older delta only once the newer ones
            # add up to its size.
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            )
            oldest = _parse_version(deltas[start])
            compacted_df = self._latest(self._rows(spark, deltas[start:]))
            _commit(root, compacted_df, f"load-{oldest['first'] or oldest['number']}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row per key, applying pending deltas to the snapshot.

        If the delta keys are small enough to broadcast, only rows with those keys are
        deduplicated. Otherwise the deltas are repartitioned to match the snapshot's buckets.
        """
        versions = _get_active_versions(SharedPath(spark, self.path))
        snapshot_df = self._rows(spark, versions[:1])
        if len(versions) <= 1:
            return snapshot_df
        deltas_df = self._rows(spark, versions[1:])
        delta_keys_df = deltas_df.select(F.struct(*self.keys).alias("_waiting"))
        if fits_broadcast(delta_keys_df):
            keys_match = F.struct(*self.keys) == F.col("_waiting")
            unmatched_df = snapshot_df.join(
                F.broadcast(delta_keys_df), keys_match, "left_anti"
            )
            matched_df = snapshot_df.join(
                F.broadcast(delta_keys_df), keys_match, "left_semi"
            )
            return unmatched_df.union(self._latest(matched_df.union(deltas_df)))
        if num_buckets := int(_parse_version(versions[0])["buckets"] or 0):
            with self._in_catalog(spark, versions[0], num_buckets) as table:
                snapshot_df, deltas_df = spark.table(table), deltas_df.repartition(
                    num_buckets, *self.keys
                )
        return self._latest(snapshot_df.union(deltas_df))

    def superseded(self, spark: SparkSession) -> list[str]:
        """List version directories that new readers no longer use, for a retention job to expire."""
        root = SharedPath(spark, self.path)
        active_paths = list(map(str, _get_active_versions(root)))
        paths = (f"{root}/{name}" for name in _list_versions(root))
        return [
            path
            for path in paths
            if path not in active_paths and path < max(active_paths, default="")
        ]

    def _rewrite(
        self, spark: SparkSession, root: SharedPath, versions: list[SharedPath]
    ) -> None:
        buckets_by_size = sum(version.size() for version in versions) // BUCKET_BYTES
        num_buckets = min(
            max(buckets_by_size, spark.sparkContext.defaultParallelism, 2), MAX_BUCKETS
        )
        latest_df = self._latest(
            self._rows(spark, versions).repartition(num_buckets, *self.keys)
        )
        table = make_unique_name("keyed")
        version_dir = _next_version_folder(root, f"full-{num_buckets}")
        writer = (
            _writer_with_success_marker(latest_df)
            .format("parquet")
            .option("path", version_dir.absolute())
        )
        writer.bucketBy(num_buckets, *self.keys).saveAsTable(table)
        catalog.drop_external_table(spark, table)

    @contextmanager
    def _in_catalog(
        self, spark: SparkSession, version_dir: SharedPath, num_buckets: int
    ) -> Iterator[str]:
        """Temporarily register a version as a table, since Spark gets bucketing only from a catalog."""
        table = make_unique_name("keyed")
        catalog.declare_table(
            spark,
            table,
            self.schema,
            location=str(version_dir),
            bucket_by=self.keys,
            buckets=num_buckets,
        )
        try:
            yield table
        finally:
            catalog.drop_external_table(spark, table)

    def _rows(self, spark: SparkSession, versions: Sequence[SharedPath]) -> DataFrame:
        if not versions:
            return spark.range(0).select().to(self.schema.toNullable()).limit(0)
        return spark.read.schema(self.schema).parquet(*map(str, versions))

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.order)


def _writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def _commit(root: SharedPath, df: DataFrame, suffix: str) -> SharedPath:
    version_dir = _next_version_folder(root, suffix)
    _writer_with_success_marker(df).parquet(str(version_dir))
    return version_dir


def _next_version_folder(root: SharedPath, suffix: str) -> SharedPath:
    number = 1 + max(
        (int(VERSION.match(name)["number"]) for name in _list_versions(root)), default=0
    )
    return root / f"{number:010d}-{suffix}"


def _parse_version(version_dir: SharedPath) -> re.Match:
    return VERSION.fullmatch(str(version_dir).rpartition("/")[2])


def _list_versions(root: SharedPath) -> list[str]:
    return [name for name in root.names() if VERSION.fullmatch(name)]


def _get_active_versions(root: SharedPath) -> list[SharedPath]:
    """Return the latest committed snapshot, followed by the committed deltas not yet superseded."""
    active_versions, compacted_from = [], None
    for name in reversed(_list_versions(root)):
        version = VERSION.fullmatch(name)
        is_superseded = (
            compacted_from is not None and version["number"] >= compacted_from
        )
        if not is_superseded and (root / f"{name}/_SUCCESS").exists():
            active_versions.insert(0, root / name)
            compacted_from = version["first"]
            if version["full"]:
                break
    return active_versions

"""Detection and salting of hot keys, which have too many rows for a single task.

Sampling affects only how work is partitioned, never the results. Missing a hot key or wrongly
flagging a cold one changes only the load balance across tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from sluiceway.operators.sizing import estimated_bytes

MIN_SLICE_ROWS_CONF = "spark.sluiceway.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Used only to detect from its byte size, without counting, that an input is too small to split.
TYPICAL_ROW_BYTES = 40

# Slices are a fraction of a shuffle partition and small enough to fit in a Python worker's memory.
SLICES_PER_PARTITION = 4
PREFERRED_SLICE_ROWS = 1_000_000
SAMPLES_PER_SLICE = 32

# Maximum number of slices per input. This bounds every list of hot keys, slice boundaries and
# slice summaries, regardless of input size.
MAX_SLICES = 65_536


def fingerprint(keys: Sequence[str]) -> Column:
    """Hash a key of any type to a non-null bigint. A collision only makes a cold key look hot."""
    return F.xxhash64(*keys)


def has_fingerprint(keys: Sequence[str], fingerprints: Collection[int]) -> Column:
    return (
        fingerprint(keys).isin(sorted(fingerprints)) if fingerprints else F.lit(False)
    )


@dataclass(frozen=True)
class SliceSample:
    """A sample that is dense enough for the smallest slices, so the input need not be counted."""

    rows: DataFrame
    rate: float

    @classmethod
    def draw(cls, df: DataFrame, columns: Sequence[str]) -> SliceSample | None:
        """Sample ``columns``, or return None if their estimated size fits in a single slice."""
        min_slice_rows = _get_min_slice_rows(df)
        projected = df.select(*columns)
        if estimated_bytes(projected) <= min_slice_rows * TYPICAL_ROW_BYTES:
            return None
        rate = min(SAMPLES_PER_SLICE / min_slice_rows, 1.0)
        return cls(projected.sample(rate, seed=0), rate)

    def per_slice(self, sample_size: int) -> float:
        """Return the number of sampled rows per slice, given ``sample_size`` rows in total."""
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slices_by_size = sample_size / self.rate // PREFERRED_SLICE_ROWS
        num_slices = min(
            max(SLICES_PER_PARTITION * num_partitions, slices_by_size), MAX_SLICES
        )
        return max(_get_min_slice_rows(self.rows) * self.rate, sample_size / num_slices)


def _get_min_slice_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))
    )


@dataclass(frozen=True)
class HotKeys:
    """The fingerprints of a table's hot keys, each with its number of salt buckets."""

    keys: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        sample = SliceSample.draw(df, keys)
        if sample is None:
            return cls(keys, {})
        counts = sample.rows.rollup(fingerprint(keys)).count()
        candidates = counts.filter(F.col("count") > sample.per_slice(0)).orderBy(
            F.desc("count")
        )
        key_counts = dict(candidates.take(MAX_SLICES + 1))
        slice_size = sample.per_slice(key_counts.pop(None, 0))
        slices_per_key = {
            key: size / slice_size
            for key, size in key_counts.items()
            if size > slice_size
        }
        return cls(
            keys,
            {key: 2 ** math.ceil(math.log2(n)) for key, n in slices_per_key.items()},
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        return has_fingerprint(self.keys, self.pieces)

    def scatter(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt depends on the row's values and partition id, not on randomness or row order, so
        task retries are deterministic and duplicate rows in different partitions still spread out.
        """
        atomic_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        row_hash = (
            F.xxhash64(F.spark_partition_id(), *atomic_columns) if self else F.lit(0)
        )
        bucket = F.when(self.is_hot(), F.pmod(row_hash, self._piece_count())).otherwise(
            0
        )
        return df.withColumn(salt_column, bucket.cast("int"))

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        all_buckets = F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        return df.withColumn(salt_column, all_buckets if self else F.lit(0))

    def _piece_count(self) -> Column:
        hashes_by_count = defaultdict(list)
        for key_hash, num_buckets in self.pieces.items():
            hashes_by_count[num_buckets].append(key_hash)
        cases = [
            F.when(has_fingerprint(self.keys, hashes), n)
            for n, hashes in hashes_by_count.items()
        ]
        return F.coalesce(*cases, F.lit(1))

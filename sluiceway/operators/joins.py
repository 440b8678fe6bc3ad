"""Equi-joins that choose between broadcasting and salting, and blocked cross joins."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.sizing import fits_broadcast
from sluiceway.operators.skew import HotKeys

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
GRID_BLOCK_ROWS = 4096


class SkewedJoinSide:
    """The left side of equi-joins on ``keys`` that spread hot keys across tasks.

    Hot keys are detected lazily and cached. ``sample_from`` is an optional table with the same
    keys that is cheaper to sample. For a stream, pass a table of historical rows; otherwise
    skewed micro-batches are left to adaptive query execution.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], sample_from: DataFrame | None = None
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._sample_from = sample_from or rows

    def join(self, right: DataFrame, how: str = "inner") -> DataFrame:
        """Broadcast join ``right`` if it fits the session's threshold; otherwise shuffle join.

        A shuffle join salts each hot key and replicates the other side's matching rows for every
        salt value. An inner join does this for the hot keys of both sides.
        """
        if how not in JOIN_TYPES:
            raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
        left = self._rows
        keys = self._keys
        salt_columns = []
        if left.select(keys).dtypes != right.select(keys).dtypes:
            raise ValueError(f"the keys {keys} must have the same types on both sides")
        if fits_broadcast(right):
            return left.join(F.broadcast(right), keys, how)
        # Null join keys never match, so drop them before replication unless the join keeps them.
        keys_not_null = reduce(operator.and_, map(F.isnotnull, keys))
        left = left.filter(keys_not_null) if how == "inner" else left
        right = right.filter(keys_not_null)
        right_hot_keys = how == "inner" and HotKeys.find(right, keys)
        if self._hot:
            salt_columns.append(salt := "_left_piece")
            left = self._hot.scatter(left, salt)
            right = self._hot.replicate(right, salt)
        if right_hot_keys:
            salt_columns.append(salt := "_right_piece")
            left = right_hot_keys.replicate(left, salt)
            right = right_hot_keys.scatter(right, salt)
        return left.join(right, keys + salt_columns, how).drop(*salt_columns)

    @cached_property
    def _hot(self) -> HotKeys | None:
        source = self._sample_from
        return None if source.isStreaming else HotKeys.find(source, self._keys)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a one-off skew-aware join. See ``SkewedJoinSide.join``."""
    return SkewedJoinSide(left, keys, sample_from).join(right, how)


def blocked_cross_join(
    rows: DataFrame, other: DataFrame, block_rows: int = GRID_BLOCK_ROWS
) -> DataFrame:
    """Return the Cartesian product of ``rows`` and ``other``.

    ``other`` is packed into blocks of about ``block_rows`` rows, which are exploded only after
    the join. The output rows are not shuffled, and neither input has to fit in a single task.
    """
    num_blocks = max(1, math.ceil(other.count() / block_rows))
    block_id = (
        F.pmod(F.xxhash64(*other.columns), F.lit(num_blocks))
        .cast("int")
        .alias("_block")
    )
    blocks = other.groupBy(block_id).agg(
        F.collect_list(F.struct(*other.columns)).alias("_cells")
    )
    replicated = rows.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    # Repartition so that the single task scanning a small input doesn't explode every block.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = skew_join(replicated.repartition(num_partitions), blocks, ["_block"])
    return joined.select(*rows.columns, F.inline("_cells"))

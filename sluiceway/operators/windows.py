"""Exact window functions that run in parallel on skewed data.

``Window.partitionBy(key)`` sorts all rows of a key in one task. ``SlicedWindow`` range-partitions
each hot key into slices at sampled quantiles and evaluates the window within each slice. Values
needed from other slices, such as the preceding sum, come from a summary table with one row per
slice. Other keys use a single slice, and without hot keys the plan is a standard window.

With hot keys the input is scanned twice: to sample it, and to checkpoint hot and non-hot rows
separately. All subsequent windows compute their slice summaries from the hot rows only.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sluiceway.functions.times import TIMESTAMP_FORMAT_OPTIONS
from sluiceway.operators.skew import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    SliceSample,
    fingerprint,
    has_fingerprint,
)
from sluiceway.session import cut_and_measure, checkpoint_and_split, make_unique_name


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so that it can be evaluated in slices.

    ``within`` computes a row's local value over the ordered rows of its slice. ``summarise``
    aggregates a slice, given the local value and the row's sort key. ``across`` computes a slice's
    carry (the cross-slice contribution) from the ordered summaries. ``combine`` merges the local
    value with the carry, which is null for unsplit keys.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Slice boundaries are sampled from ``sample_from``. They do not affect the results, so this can
    be the raw table, before expensive steps such as deduplication. Rows that tie on all ``order``
    columns share a slice, so the last order column should be unique.
    """

    def __init__(
        self, sample_from: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        self.slice, self._hot = self.helpers = [
            make_unique_name("_slice"),
            make_unique_name("_hot"),
        ]
        self._cut_type = sample_from.select(*self.keys, *self.order).schema
        self._cuts = self._sample_cuts(sample_from)
        self.partition_by = [*self.keys, *self.helpers] if self._cuts else self.keys

    @property
    def has_hot_keys(self) -> bool:
        return bool(self._cuts)

    def in_hot_slice(self) -> Column:
        return F.col(self._hot)

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add the ``helpers`` columns: slice index (count of preceding boundaries) and hot-key flag.

        The flag is a literal on each side of a union, so a later filter on ``in_hot_slice``
        scans only the checkpointed hot rows.
        """
        if self.slice in df.columns:
            return df
        unsplit_cols = {self.slice: F.lit(0), self._hot: F.lit(False)}
        if not self._cuts:
            return df.withColumns(unsplit_cols)
        is_hot = has_fingerprint(self.keys, {key for key, _ in self._cuts})
        hot_df, non_hot_df = checkpoint_and_split(self._numbered(df, is_hot), is_hot)
        return non_hot_df.withColumns(unsplit_cols).union(
            hot_df.withColumn(self._hot, F.lit(True))
        )

    def _numbered(self, df: DataFrame, is_hot: Column) -> DataFrame:
        """Assign slice indexes by binary search, with one projection per level to preserve codegen."""
        sort_key = F.when(is_hot, F.struct(*self.keys, *self.order))
        df = df.withColumns({"_position": sort_key, self.slice: F.lit(0)})
        index = F.col(self.slice)
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots_json = ",".join(
                boundary for _, boundary in self._cuts[2**level - 1 :: 2 ** (level + 1)]
            )
            pivots = F.from_json(
                F.lit(f"[{pivots_json}]"),
                ArrayType(self._cut_type),
                TIMESTAMP_FORMAT_OPTIONS,
            )
            is_after_pivot = F.when(
                F.get(pivots, index) < F.col("_position"), 1
            ).otherwise(0)
            df = df.withColumn(self.slice, 2 * index + is_after_pivot)
        return df.drop("_position")

    def add(self, df: DataFrame, ties: int = 0, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. Calls can be chained without shuffling the rows again.

        The first ``ties`` order columns are treated as additional partition columns. The result
        retains the ``self.helpers`` columns; drop them after the last call.
        """
        tie_cols = self.order[:ties]
        order = self.order[ties:]
        partition_cols = [*self.partition_by, *tie_cols]
        local_window = Window.partitionBy(*partition_cols).orderBy(*order)
        local_exprs = {
            name: measure.within(local_window) for name, measure in measures.items()
        }
        sliced_df = self.with_slices(df)
        # Later windows can reuse partitioning by slice, but not partitioning by the tie columns.
        needs_repartition = tie_cols and sliced_df is not df
        partitioned_df = (
            sliced_df.repartition(*self.partition_by)
            if needs_repartition
            else sliced_df
        )
        local_df = partitioned_df.withColumns(local_exprs)
        if self._cuts:
            hot_df = sliced_df.filter(self.in_hot_slice()).withColumns(local_exprs)
            with_carry_df = join_per_slice(
                local_df, self._carries(hot_df, ties, measures), partition_cols
            )
        else:
            with_carry_df = local_df.withColumn(
                "_carry", F.lit(None).cast(local_df.select(*local_exprs).schema)
            )
        combined_exprs = {
            n: m.combine(F.col(n), F.col("_carry")[n]) for n, m in measures.items()
        }
        return with_carry_df.withColumns(combined_exprs).drop("_carry")

    def _carries(
        self, hot_df: DataFrame, ties: int, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute a ``_carry`` struct per slice with the cross-slice contribution to each measure."""
        tie_cols = self.order[:ties]
        sort_key = F.struct(*self.order[ties:])
        partition_cols = [*self.partition_by, *tie_cols]
        summaries_df = hot_df.groupBy(*partition_cols).agg(
            *[
                m.summarise(F.col(name), sort_key).alias(name)
                for name, m in measures.items()
            ]
        )
        if tie_cols:
            summaries_df = self._at_slice_ends(summaries_df, tie_cols)
        cross_slice_window = Window.partitionBy(*self.keys, *tie_cols).orderBy(
            self.slice
        )
        carry_exprs = [
            m.across(F.col(name), cross_slice_window).alias(name)
            for name, m in measures.items()
        ]
        return summaries_df.select(
            *partition_cols, F.struct(*carry_exprs).alias("_carry")
        )

    def _at_slice_ends(self, summaries_df: DataFrame, tie_cols: list[str]) -> DataFrame:
        """Keep the first and last tie group of each slice; only these can span a slice boundary."""
        tie_key = F.struct(*tie_cols)
        slice_window = Window.partitionBy(*self.partition_by)
        is_at_boundary = (tie_key == F.min(tie_key).over(slice_window)) | (
            tie_key == F.max(tie_key).over(slice_window)
        )
        return summaries_df.withColumn("_at_end", is_at_boundary).filter("_at_end")

    def _sample_cuts(self, source_df: DataFrame) -> list[tuple[int, str]]:
        """Sample slice boundaries as (key fingerprint, JSON sort key) pairs, in ascending order."""
        columns = [*self.keys, *self.order]
        sample = SliceSample.draw(source_df, columns)
        if sample is None:
            return []
        sample_df, metrics = cut_and_measure(sample.rows, rows=F.count("*"))
        available_per_slice = sample.per_slice(metrics["rows"])
        if metrics["rows"] <= available_per_slice:
            return []
        samples_per_slice = min(math.ceil(available_per_slice), SAMPLES_PER_SLICE)
        downsampled_df = sample_df.sample(
            min(samples_per_slice / available_per_slice, 1.0), seed=1
        )
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        boundaries_df = downsampled_df.withColumn("_number", row_num).filter(
            F.col("_number") % samples_per_slice == 0
        )
        encoded_df = boundaries_df.orderBy(*columns).select(
            fingerprint(self.keys),
            F.to_json(F.struct(*columns), TIMESTAMP_FORMAT_OPTIONS),
        )
        return [tuple(boundary) for boundary in encoded_df.take(MAX_SLICES)]


def join_per_slice(
    df: DataFrame,
    per_slice_df: DataFrame,
    join_keys: Sequence[str],
    broadcast: bool = True,
) -> DataFrame:
    """Left-join a table with at most two rows per hot-key slice, using null-safe equality.

    There are at most ``MAX_SLICES`` such slices, so the table can be broadcast if its rows are small.
    """
    key_aliases = {name: f"_same_{name}" for name in join_keys}
    join_condition = reduce(
        operator.and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in key_aliases.items())
    )
    lookup_df = per_slice_df.withColumnsRenamed(key_aliases)
    joined_df = df.join(
        F.broadcast(lookup_df) if broadcast else lookup_df, join_condition, "left"
    )
    return joined_df.drop(*key_aliases.values())


def running_sum(value: Column) -> WindowMeasure:
    """The cumulative sum of ``value``, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summarise=lambda _local, _sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def row_number() -> WindowMeasure:
    """The 1-based row number, as a 64-bit integer."""
    return running_sum(F.lit(1))


def total(value: Column) -> WindowMeasure:
    """The sum of ``value`` over the whole group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summarise=lambda _local, _sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def group_size() -> WindowMeasure:
    return total(F.lit(1))


def lag(value: Column) -> WindowMeasure:
    """The previous row's ``value``, or null for the first row."""
    return WindowMeasure(
        within=lambda window: F.lag(_wrap_nullable(value)).over(window),
        summarise=lambda _local, sort_key: F.max_by(_wrap_nullable(value), sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def lead(value: Column) -> WindowMeasure:
    """The next row's ``value``, or null for the last row."""
    return WindowMeasure(
        within=lambda window: F.lead(_wrap_nullable(value)).over(window),
        summarise=lambda _local, sort_key: F.min_by(_wrap_nullable(value), sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def first(value: Column) -> WindowMeasure:
    """The ``value`` of the group's first row."""
    return WindowMeasure(
        within=lambda window: F.first(_wrap_nullable(value)).over(
            _cumulative_frame(window)
        ),
        summarise=lambda _local, sort_key: F.min_by(_wrap_nullable(value), sort_key),
        across=lambda summary, window: F.first(summary).over(_cumulative_frame(window)),
        combine=lambda local, carry: F.coalesce(carry, local)["value"],
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """The last non-null ``value`` strictly before the current row."""
    return WindowMeasure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda _local, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def trailing_values(value: Column, n: int) -> WindowMeasure:
    """An array of ``value`` over the current and ``n - 1`` preceding rows, including nulls."""

    def take_last_n(local: Column, carry: Column) -> Column:
        combined = F.coalesce(F.concat(carry, local), local)
        return F.slice(combined, -F.least(F.size(combined), F.lit(n)), n)["value"]

    return WindowMeasure(
        within=lambda window: F.collect_list(_wrap_nullable(value)).over(
            window.rowsBetween(1 - n, 0)
        ),
        summarise=F.max_by,
        across=lambda tail, window: F.flatten(
            F.collect_list(tail).over(window.rowsBetween(-n, -1))
        ),
        combine=take_last_n,
    )


def tile(row_num: Column, row_count: Column, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from the row number and group row count; larger tiles come first."""
    base_size = F.call_function("div", row_count, F.lit(num_tiles))
    num_large_tiles = row_count % num_tiles
    in_large_tile = row_num <= num_large_tiles * (base_size + 1)
    index = F.when(
        in_large_tile, F.call_function("div", row_num - 1, base_size + 1)
    ).otherwise(F.call_function("div", row_num - 1 - num_large_tiles, base_size))
    return (index + 1).cast("int")


def _wrap_nullable(value: Column) -> Column:
    """Wrap ``value`` in a non-null struct to distinguish a null value from a missing row."""
    return F.struct(value.alias("value"))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

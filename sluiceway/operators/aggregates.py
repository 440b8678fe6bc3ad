"""Aggregation operators. Each reduces rows map-side before shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from sluiceway.functions.numbers import finite_or_null
from sluiceway.operators import windows as W

# More groups give ``get_top_k_distinct`` a tighter lower bound, so fewer rows are shuffled.
GROUPS_PER_TOP_ROW = 8


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def get_top_k_distinct(df: DataFrame, id_col: str, value_col: str, k: int) -> DataFrame:
    """Return the top ``k`` distinct rows by ``value_col``, ranked in ``place``; ties break by id.

    Deduplicating first would shuffle the whole table, so the ids are hashed into buckets instead.
    The maxima of ``k`` buckets come from ``k`` different rows, so the smallest is a lower bound
    that can be pushed down to the scan. Only the few rows that pass that filter are shuffled.
    """
    bucket = F.pmod(F.xxhash64(id_col), F.lit(GROUPS_PER_TOP_ROW * max(k, 1)))
    maxima_df = (
        df.groupBy(bucket)
        .agg(F.max(value_col).alias("top"))
        .orderBy(F.desc("top"))
        .limit(k)
    )
    n_maxima, lower_bound = maxima_df.agg(F.count("top"), F.min("top")).first()
    candidates_df = df.filter(
        F.col(value_col) >= lower_bound
        if n_maxima == k
        else F.col(value_col).isNotNull()
    )
    order = [F.desc(value_col), F.asc(id_col)]
    top_k_df = candidates_df.distinct().orderBy(order).limit(k)
    return top_k_df.select(
        F.row_number().over(Window.orderBy(order)).alias("place"), "*"
    )


def pairs_to_map(
    df: DataFrame,
    id_cols: Sequence[str],
    key_col: str,
    value_col: str,
    order: str,
    into: str,
) -> DataFrame:
    """Aggregate key/value rows into one key-sorted map per id, keeping each key's latest value."""
    latest_df = get_latest_per_key(
        df.select(*id_cols, key_col, value_col, order), [*id_cols, key_col], [order]
    )
    entries = F.sort_array(F.collect_list(F.struct(key_col, value_col)))
    return latest_df.groupBy(*id_cols).agg(F.map_from_entries(entries).alias(into))


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute one linearly interpolated percentile of ``value_col`` per entry in ``percentiles``.

    Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This
    ranks them in a ``SlicedWindow`` instead and keeps the two adjacent to each target position.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    ranked_df = W.SlicedWindow(sample_from or non_null_df, keys, [value_col]).add(
        non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies")),
        _through=W.running_sum(F.col("_copies")),
        _size=W.total(F.col("_copies")),
    )

    def get_value_at(index: Column) -> Column:
        contains_index = index.between(
            F.col("_through") - F.col("_copies"), F.col("_through") - 1
        )
        return F.max(F.when(contains_index, F.col(value_col).cast("double")))

    def interpolate_percentile(fraction: float) -> Column:
        position = fraction * (F.col("_size") - 1)
        low = get_value_at(F.floor(position))
        high = get_value_at(F.ceil(position))
        return low + F.max(position - F.floor(position)) * (high - low)

    return ranked_df.groupBy(*keys).agg(
        *[interpolate_percentile(p).alias(name) for name, p in percentiles.items()]
    )


def preaggregate_for_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    sample_from: DataFrame,
) -> DataFrame:
    """Pre-aggregate each group, preserving its weighted median, and add its ``total_weight``.

    Rows with equal values are merged. For hot keys, each slice of values that cannot contain the
    median is also collapsed to one row, so the remaining rows fit in a single task.
    """
    window = W.SlicedWindow(sample_from, keys, [value_col])
    aggregated_df = df.groupBy(*keys, value_col).agg(
        F.sum(weight_col).alias(weight_col)
    )
    ranked_df = window.add(
        aggregated_df,
        _through=W.running_sum(F.col(weight_col)),
        total_weight=W.total(F.col(weight_col)),
    )
    if not window.has_hot_keys:
        return ranked_df.select(*keys, "total_weight", value_col, weight_col)
    partition_cols = window.partition_by
    slice_window = Window.partitionBy(*partition_cols)
    start_weight = F.min(F.col("_through") - F.col(weight_col)).over(slice_window)
    end_weight = F.max("_through").over(slice_window)
    contains_median = (2 * start_weight < F.col("total_weight")) & (
        2 * end_weight >= F.col("total_weight")
    )
    representative_value = F.when(contains_median, F.col(value_col)).otherwise(
        F.min(value_col).over(slice_window)
    )
    return (
        ranked_df.withColumn(value_col, representative_value)
        .groupBy(*partition_cols, "total_weight", value_col)
        .agg(F.sum(weight_col).alias(weight_col))
        .drop(*window.helpers)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one summary row per numeric column in one scan. NaN and infinity count as missing."""

    def summarize_column(name: str) -> Column:
        is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        value = finite_or_null(F.col(name)) if is_float else F.col(name)
        double_value = value.cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.count(value).alias("n_present"),
            F.count_distinct(value).alias("n_distinct"),
            F.min(double_value).alias("min_value"),
            F.max(double_value).alias("max_value"),
            F.avg(double_value).alias("mean_value"),
            F.stddev_samp(double_value).alias("stddev_value"),
        )

    return df.agg(F.array(*map(summarize_column, columns)).alias("all")).select(
        F.inline("all")
    )

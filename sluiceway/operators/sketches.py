"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a relative standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# With this many values per level, a quantile's rank has a standard error of about 0.015%.
QUANTILE_SKETCH_SIZE = 8192

# Global sketches are pre-merged in this many groups, so no task receives every partial sketch.
SKETCH_MERGE_GROUPS = 1024


def estimate_distinct(
    df: DataFrame, key: str, columns: Mapping[str, str], rows_as: str
) -> DataFrame:
    """Return row counts and approximate distinct counts per ``key``, plus a grand total row.

    ``columns`` maps each output name to the column it counts. The total row has a null key and
    merges the per-group sketches, so the input is read once.
    """

    def build_sketch(column: str) -> Column:
        # Sketches skip empty strings; hashing first keeps them and makes any type countable.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

    groups = df.groupBy(key).agg(
        F.count("*").alias(rows_as),
        *[build_sketch(source).alias(n) for n, source in columns.items()],
    )
    grand_total = groups.agg(
        F.zeroifnull(F.sum(rows_as)).alias(rows_as),
        *[F.hll_union_agg(n).alias(n) for n in columns],
    )
    return groups.unionByName(grand_total, allowMissingColumns=True).withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns}
    )


def estimate_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return aggregate expressions for approximate quantiles of a bigint column.

    Each estimate is a value from the column; ``percentile_approx`` would round values to doubles.
    """
    sketch = F.kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE)
    return [
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability)).alias(name)
        for name, probability in probabilities.items()
    ]


def estimate_frequent_items(
    df: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Find the non-null values whose estimated relative frequency is at least ``min_support``.

    Returns ``item``, its count ``estimate`` from a fixed-size sketch, and the exact non-null
    ``total``. The estimation error is less than a tenth of ``min_support`` times the total.
    """
    max_items = math.ceil(2 / min_support)
    max_items_tracked = F.lit(20 * max_items)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(max_items))
    summary = (
        df.filter(F.col(column).isNotNull())
        .withColumn("_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("total").alias("total"))
    )
    candidates = summary.select(F.inline("top"), "total").withColumnRenamed(
        "count", "estimate"
    )
    return candidates.filter(F.col("estimate") >= min_support * F.col("total"))

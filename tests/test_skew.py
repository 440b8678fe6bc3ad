"""Skew handling matches Spark's native windows and joins while splitting hot keys into smaller groups."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluiceway.operators import user_code
from sluiceway.operators import windows as W
from sluiceway.operators.aggregates import preaggregate_for_median
from sluiceway.operators.joins import JOIN_TYPES, skew_join, blocked_cross_join
from sluiceway.operators.skew import HotKeys
from tests.comparing import assert_rows, get_query_plan, collect_rows

ROW_COUNT = 600_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which key 0 accounts for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000 + 1)
    return spark.range(ROW_COUNT).select(key.alias("key"), "id")


def largest_group(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def random_rows(session, row_count, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None] * 4 + list("abcdefgh")
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 1, 1, 1, 2, n]),
            n,
            rng.choice([None, n, -1]),
        )
        for n in range(row_count)
    ]
    return session.createDataFrame(rows, "key string, at int, id int, value int")


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_sliced_window_matches_native_window(request, session_name):
    df = random_rows(request.getfixturevalue(session_name), 120, seed=1)
    value = F.col("value")
    window = W.SlicedWindow(df, ["key"], ["at", "id"])
    assert window.has_hot_keys == (session_name == "strained")
    actual_df = window.add(
        window.add(df, ties=1, tie_no=W.row_number(), tie_size=W.group_size()),
        running=W.running_sum(value),
        total=W.total(value),
        previous=W.lag(value),
        following=W.lead(value),
        first=W.first(value),
        known=W.previous_non_null(value),
        recent=W.trailing_values(value, 7),
    )

    ordered_window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = df.select(
        "*",
        F.row_number().over(Window.partitionBy("key", "at").orderBy("id")),
        F.count("*").over(Window.partitionBy("key", "at")),
        F.sum(value).over(ordered_window),
        F.sum(value).over(Window.partitionBy("key")),
        F.lag(value).over(ordered_window),
        F.lead(value).over(ordered_window),
        F.first(value).over(ordered_window),
        F.last(value, True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.collect_list(F.struct(value)).over(ordered_window.rowsBetween(-6, 0))[
            "value"
        ],
    )
    assert_rows(actual_df.drop(*window.helpers), collect_rows(expected_df))


def test_tile_matches_ntile(spark):
    df = spark.sql(
        "SELECT id AS size, explode(sequence(1, id)) AS number FROM range(1, 14)"
    )
    ntile = F.ntile(4).over(Window.partitionBy("size").orderBy("number"))
    pairs = collect_rows(df.select(W.tile(F.col("number"), F.col("size"), 4), ntile))
    assert all(actual == expected for actual, expected in pairs)


def test_sliced_window_splits_hot_key_into_small_slices(lopsided):
    window = W.SlicedWindow(lopsided, ["key"], ["id"])
    numbered_df = window.add(lopsided, number=W.row_number())
    assert largest_group(numbered_df, "key", window.slice) < ROW_COUNT / 15
    assert numbered_df.filter("key = 0 AND number <> id / 3 + 1").isEmpty()


def test_salting_splits_hot_key_into_small_buckets(lopsided):
    hot_keys = HotKeys.find(lopsided, ["key"])
    assert len(hot_keys.pieces) == 1
    assert (
        largest_group(hot_keys.scatter(lopsided, "piece"), "key", "piece")
        < ROW_COUNT / 15
    )


def test_preaggregation_shrinks_hot_group_and_preserves_median(lopsided):
    weighted_df = lopsided.withColumn("weight", F.lit(1))
    hot_key_df = preaggregate_for_median(
        weighted_df, ["key"], "id", "weight", weighted_df
    ).filter("key = 0")
    row_count, total_weight, median = hot_key_df.selectExpr(
        "count(*)", "sum(weight)", "percentile(id, 0.5, weight)"
    ).first()
    assert (
        row_count < ROW_COUNT / 15
        and total_weight == ROW_COUNT / 3
        and abs(median - ROW_COUNT / 2) < 3
    )


def test_map_groups_processes_hot_group_in_slices(lopsided):
    def summarize_slice(rows, prior_count):
        return {
            "key": rows["key"][:1],
            "size": [rows.num_rows],
            "before": [prior_count or 0],
        }

    combiner = user_code.SliceStateCombiner(len, lambda acc, count: acc + count)
    schema = "key long, size long, before long"
    result_df = user_code.map_groups(
        lopsided, ["key"], ["id"], summarize_slice, schema, combiner
    )
    slices = sorted(
        (offset, size) for _, size, offset in collect_rows(result_df.filter("key = 0"))
    )
    assert max(size for _, size in slices) < ROW_COUNT / 15
    assert [offset for offset, _ in slices] + [ROW_COUNT / 3] == [0] + [
        sum(pair) for pair in slices
    ]


@pytest.mark.parametrize("state_bytes", [10, 3_000_000])
def test_map_groups_broadcasts_only_small_state(lopsided, state_bytes):
    combiner = user_code.SliceStateCombiner(
        lambda rows: bytes(state_bytes), lambda acc, state: state
    )
    result_df = user_code.map_groups(
        lopsided,
        ["key"],
        ["id"],
        lambda rows, _: {"n": [len(rows)]},
        "n long",
        combiner,
    )
    is_broadcast = (
        "ResolvedHint" in result_df._jdf.queryExecution().analyzed().toString()
    )
    assert is_broadcast == (state_bytes == 10)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_native_join(strained, how):
    left_df = random_rows(strained, 90, seed=2)
    right_df = random_rows(strained, 24, seed=3).select(
        "key", F.col("id").alias("other")
    )
    joined_df = skew_join(left_df, right_df, ["key"], how)
    assert "_left_piece" in get_query_plan(
        joined_df
    ) and "Broadcast" not in get_query_plan(joined_df)
    assert_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))


def test_skew_join_broadcasts_only_small_tables(spark, lopsided):
    small_df, large_df = (spark.range(size).toDF("key") for size in (10, 10**9))
    assert "BroadcastHashJoin" in get_query_plan(
        skew_join(lopsided, small_df, ["key"], "left")
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        skew_join(lopsided, large_df, ["key"], "left")
    )


def test_salted_join_rejects_mismatched_key_types(strained):
    with pytest.raises(ValueError, match="same types"):
        skew_join(strained.range(9), strained.sql("SELECT 1 AS id"), ["id"])


def test_blocked_cross_join_emits_each_pair_once(strained):
    pairs_df = blocked_cross_join(
        strained.range(7).toDF("row"), strained.range(50).toDF("column"), block_rows=4
    )
    assert Counter(collect_rows(pairs_df)) == Counter(
        (r, c) for r in range(7) for c in range(50)
    )

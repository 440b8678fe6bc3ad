"""Event-time window aggregations and joins. Timestamps are timezone-naive and treated as UTC."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import (
    epoch_micros,
    from_epoch_micros,
    period_number,
    to_micros,
)
from sluiceway.operators.skew import HotKeys

# Added to the allowed lateness, because Spark drops rows whose event time equals the watermark.
WATERMARK_STEP = timedelta(milliseconds=1)

# A left row whose join interval crosses into the next time bucket is stored in state twice.
# Buckets eight intervals wide limit that to about one row in eight.
JOIN_RANGES_PER_PERIOD = 8


def aggregate_windows_without_watermark(
    stream_df: DataFrame,
    time_col: str,
    duration: timedelta,
    agg_exprs: Sequence[Column],
    slide: timedelta | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate into epoch-aligned windows with no watermark, so late rows are never dropped."""
    window = F.window(
        time_col, _format_interval(duration), _format_interval(slide or duration)
    )
    agg_df = stream_df.groupBy(window, *keys).agg(*agg_exprs)
    return _with_window_bounds(agg_df, F.col("window.start"), F.col("window.end"))


def closed_windows(
    stream_df: DataFrame,
    time_col: str,
    duration: timedelta,
    agg_exprs: Sequence[Column],
    delay: timedelta,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate into tumbling windows, each appended once, ``delay`` after its end in event time.

    Once a window closes, its state is evicted and late rows for it are dropped.
    """
    window_index = period_number(F.col(time_col), duration).alias("_period")
    watermarked_df = _with_watermark(stream_df, time_col, "_at", delay)
    agg_df = watermarked_df.groupBy(
        F.window("_at", _format_interval(duration)), window_index, *keys
    ).agg(*agg_exprs)
    start = from_epoch_micros(F.col("_period") * to_micros(duration))
    return _with_window_bounds(agg_df, start, start + F.lit(duration)).drop("_period")


def interval_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    left_time_col: str,
    right_time_col: str,
    interval: timedelta,
    allowed_lateness: timedelta,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each left row to right rows with the same key from 0 to ``interval`` later, inclusive.

    Rows of either stream may arrive up to ``allowed_lateness`` late, and are evicted from state
    once they can no longer match. The join key includes a time bucket, so a row is compared only
    with rows close in time and a high-volume key is spread across tasks. Right rows for
    ``hot_keys`` are split further by salting.
    """
    hot_keys = hot_keys or HotKeys([join_key], {})
    delay = allowed_lateness + WATERMARK_STEP

    def to_time_bucket(time: Column) -> Column:
        return period_number(time, interval * JOIN_RANGES_PER_PERIOD)

    def is_in_interval(right_col: str, left_col: str) -> Column:
        return F.col(right_col).between(
            F.col(left_col), F.col(left_col) + F.lit(interval)
        )

    time_buckets = F.sequence(
        to_time_bucket(F.col(left_time_col)),
        to_time_bucket(F.col(left_time_col) + F.lit(interval)),
    )
    salted_left_df = hot_keys.replicate(left_df, "_piece").withColumn(
        "_period", F.explode(time_buckets)
    )
    salted_right_df = hot_keys.scatter(right_df, "_piece").withColumn(
        "_period", to_time_bucket(F.col(right_time_col))
    )
    key_aliases = {name: f"_same_{name}" for name in (join_key, "_piece", "_period")}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    joined_df = _with_watermark(salted_left_df, left_time_col, "_cause_at", delay).join(
        _with_watermark(
            salted_right_df.withColumnsRenamed(key_aliases),
            right_time_col,
            "_effect_at",
            delay,
        ),
        [
            *key_conditions,
            is_in_interval(right_time_col, left_time_col),
            is_in_interval("_effect_at", "_cause_at"),
        ],
    )
    return joined_df.select(*left_df.columns, *right_df.drop(join_key).columns)


def _with_watermark(
    stream_df: DataFrame, time_col: str, watermark_col: str, delay: timedelta
) -> DataFrame:
    """Drop rows with a null ``time_col`` and add it as the watermarked timestamp ``watermark_col``.

    Spark's initial watermark is the Unix epoch, so rows at or before it would be dropped as late.
    Their timestamps are clamped to just after the epoch, in the watermark column only.
    """
    micros = F.greatest(epoch_micros(F.col(time_col)), F.lit(to_micros(WATERMARK_STEP)))
    timestamped_df = stream_df.filter(F.col(time_col).isNotNull()).withColumn(
        watermark_col, F.timestamp_micros(micros)
    )
    return timestamped_df.withWatermark(watermark_col, _format_interval(delay))


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def _with_window_bounds(agg_df: DataFrame, start: Column, end: Column) -> DataFrame:
    return agg_df.select(
        start.alias("window_start"), end.alias("window_end"), *agg_df.columns[1:]
    )

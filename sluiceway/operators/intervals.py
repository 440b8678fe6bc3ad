"""Sweep-line operations on time intervals.

None of these joins rows to the intervals that contain them, so the work stays linear in the input
regardless of interval length or overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.times import epoch_micros, to_micros
from sluiceway.operators import windows as W
from sluiceway.session import cut_lineage

TIME_RESOLUTION = timedelta(microseconds=1)


def count_points_in_intervals(
    intervals: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the points with matching keys in each half-open interval ``[start, end)``.

    ``intervals`` has ``keys``, ``id``, ``start`` and ``end``; ``points`` has ``keys``, ``id`` and
    ``at``. Ids are unique within each input. The result has each interval's ``keys`` and ``id``,
    ``n_points``, and ``last_point``, the latest ``at`` counted.
    """
    boundaries = F.array(
        F.struct(F.col("start").alias("at"), F.lit(-1).alias("sign")),
        F.struct(F.greatest("start", "end").alias("at"), F.lit(1).alias("sign")),
    )
    is_point = F.col("is_point")
    events = intervals.select(
        *keys, "id", F.inline(boundaries), F.lit(False).alias("is_point")
    ).union(points.select(*keys, "id", "at", F.lit(0), F.lit(True)))
    # Boundaries sort before points with the same timestamp, so they count only earlier points.
    running_counts = W.SlicedWindow(events, keys, ["at", "is_point", "id", "sign"]).add(
        events,
        earlier=W.running_sum(is_point.cast("int")),
        latest=W.previous_non_null(F.when(is_point, F.col("at"))),
    )
    num_points = F.sum(F.col("sign") * F.col("earlier"))
    return (
        running_counts.filter(~is_point)
        .groupBy(*keys, "id")
        .agg(
            num_points.alias("n_points"),
            F.when(num_points > 0, F.max("latest")).alias("last_point"),
        )
    )


def add_rolling_count(
    window: W.SlicedWindow, events: DataFrame, duration: timedelta, output_column: str
) -> DataFrame:
    """Add a per-key event count over the trailing ``duration``, inclusive at both ends.

    ``window`` is ordered by a timestamp and a unique id. For non-hot keys the count is the
    difference of two expanding frames, since a sliding frame would be recomputed for every row. A
    hot key's frame can span many slices, so hot keys use ``count_points_in_intervals`` instead.
    """
    (time_column, id_column), keys = window.order, window.keys
    time_window = Window.partitionBy(*window.partition_by).orderBy(
        epoch_micros(F.col(time_column))
    )

    def count_up_to(offset: int) -> Column:
        return F.count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    rolling_count = count_up_to(0) - count_up_to(-to_micros(duration + TIME_RESOLUTION))
    events = window.with_slices(events)
    non_hot_events = events.filter(~window.in_hot_slice()).withColumn(
        output_column, rolling_count
    )
    if not window.has_hot_keys:
        return non_hot_events
    hot_events = cut_lineage(events.filter(window.in_hot_slice()))
    points = hot_events.select(*keys, id_column, time_column).toDF(*keys, "id", "at")
    ts = F.col("at")
    intervals = points.withColumns(
        {"start": ts - F.lit(duration), "end": ts + F.lit(TIME_RESOLUTION)}
    )
    counts = (
        count_points_in_intervals(intervals, points, keys)
        .drop("last_point")
        .toDF(*keys, id_column, output_column)
    )
    return non_hot_events.unionByName(hot_events.join(counts, [*keys, id_column]))


def compute_peak_overlap(
    intervals: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return each key's interval count, peak concurrency and the time the peak first occurs.

    Intervals are half-open, ``[start, end)``, with ``end`` after ``start``. Duplicates count once.
    """
    boundaries = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.select(*keys, id_column, "start", "end")
        .distinct()
        .select(*keys, F.inline(boundaries))
        .groupBy(*keys, "at")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("started")
        )
    )
    window = W.SlicedWindow(intervals.select(*keys, F.inline(boundaries)), keys, ["at"])
    overlap_counts = window.add(deltas, level=W.running_sum(F.col("step")))
    return overlap_counts.groupBy(*keys).agg(
        F.sum("started").alias("n_spans"),
        F.max("level").alias("peak"),
        F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
    )


def join_state_as_of(
    events: DataFrame, states: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Join each event to its key's ``state`` as of the event time, or null if it had none yet.

    Both inputs have ``keys`` and a timestamp ``at``. ``states`` has one row per key and timestamp;
    a null timestamp marks an initial state with no lower bound. Events are deduplicated.
    """
    state_changes = states.select(*keys, "at", "state").withColumn(
        "is_event", F.lit(False)
    )
    tagged_events = events.withColumn("is_event", F.lit(True))
    window = W.SlicedWindow(
        tagged_events.unionByName(state_changes, allowMissingColumns=True),
        keys,
        ["at", "is_event", id_column],
    )
    forward_filled = window.add(
        tagged_events.distinct().unionByName(state_changes, allowMissingColumns=True),
        held=W.previous_non_null(F.when(~F.col("is_event"), F.struct("state"))),
    )
    return forward_filled.filter("is_event").select(*events.columns, "held.state")


def build_validity_periods(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a ``state`` history into SCD Type 2 periods with ``valid_from`` and ``valid_to``.

    ``states`` is as in ``join_state_as_of``. Consecutive equal states share a period, a null state
    closes one without opening another, and ``period_no`` numbers each key's periods from 1.
    """
    state = F.col("state")
    window = W.SlicedWindow(states, keys, ["at"])
    state_changes = window.add(states, before=W.lag(state)).filter(
        ~state.eqNullSafe(F.col("before"))
    )
    periods = window.add(
        state_changes,
        valid_to=W.lead(F.col("at")),
        period_no=W.running_sum(state.isNotNull().cast("int")),
    )
    return periods.filter(state.isNotNull()).select(
        *keys, "period_no", "state", F.col("at").alias("valid_from"), "valid_to"
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    gap: timedelta,
) -> DataFrame:
    """Add ``session_no``, which starts at 1 and increments after inactivity longer than ``gap``."""
    window = W.SlicedWindow(events, keys, [time_column, id_column])
    lagged = window.add(events, _before=W.lag(F.col(time_column)))
    is_new_session = F.coalesce(
        F.col(time_column) - F.col("_before") > F.lit(gap), F.lit(True)
    )
    sessionized = window.add(
        lagged, session_no=W.running_sum(is_new_session.cast("int"))
    )
    return sessionized.select(*events.columns, "session_no")

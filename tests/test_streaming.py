"""Tests for late data, restarts, batch replays and state size in streaming jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluiceway.jobs import streams
from sluiceway.session import clone_session
from sluiceway.sources.upserts import KeyedTable
from sluiceway.streaming.event_time import closed_windows, interval_join
from sluiceway.streaming.runner import ReplayJob, StreamJob
from sluiceway.streaming.sinks import AppendSink, SnapshotSink
from sluiceway.streaming.state import AggregateRule, PythonRule, track_state
from tests.comparing import assert_matches_sql, assert_rows, read_table_rows

START = datetime(2024, 3, 10, 2)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


class ParquetStreamSource:
    def __init__(self, job, name, schema):
        self._session = job.session
        self._path = f"{job.folder}/{name}"
        self._schema = schema
        self.deliver([])
        self.stream = job.session.readStream.schema(schema).parquet(self._path)

    def deliver(self, rows):
        df = self._session.createDataFrame(rows, self._schema)
        df.write.mode("append").parquet(self._path)


@pytest.fixture
def job(spark):
    return StreamJob(
        clone_session(spark, {"spark.sql.shuffle.partitions": "2"}), "under_test"
    )


def count_state_rows(query):
    return query.lastProgress.stateOperators[0].numRowsTotal


@pytest.mark.parametrize("batch_bytes, batches", [(None, 1), (1, 3)])
def test_backlog_is_fully_processed_in_micro_batches(
    spark, tmp_path, batch_bytes, batches
):
    replay_job = ReplayJob(spark, "backlog", str(tmp_path))
    backlog_df = replay_job.stream(
        [spark.range(0, 30, numPartitions=3)], ["id"], batch_bytes
    )
    assert_rows(replay_job.run(AppendSink(backlog_df)), [(n,) for n in range(30)])
    assert len(list((tmp_path / "progress" / "commits").glob("[0-9]*"))) == batches


def test_closed_windows_drop_late_rows_and_evict_state(job):
    source = ParquetStreamSource(job, "events", "at timestamp_ntz")
    duration = 10 * MINUTE
    sink = AppendSink(
        closed_windows(
            source.stream, "at", duration, [F.count("*").alias("n")], duration
        )
    )
    for minute_offsets in ([1, 4], [30], [25], [2, 12, 22], [60]):
        source.deliver([(START + n * MINUTE,) for n in minute_offsets])
        query = job.drain(sink)
    windows_df = job.read(sink).select("window_start", "n")
    assert_rows(
        windows_df, [(START, 2), (START + 20 * MINUTE, 2), (START + 30 * MINUTE, 1)]
    )
    assert count_state_rows(query) == 1


def test_interval_join_matches_late_rows_then_evicts_state(job):
    left = ParquetStreamSource(job, "causes", "key string, asked timestamp_ntz")
    right = ParquetStreamSource(job, "effects", "key string, answered timestamp_ntz")
    joined_df = interval_join(
        left.stream, right.stream, "key", "asked", "answered", HOUR, 7 * DAY
    )
    lateness_cutoff = START + HOUR + 7 * DAY
    after_cutoff = START + 30 * DAY
    for left_rows, right_rows in (
        ([("slow", START)], [("early", START)]),
        ([("early", START), ("x", lateness_cutoff)], [("y", lateness_cutoff)]),
        (
            [],
            [
                ("slow", START + HOUR),
                ("slow", START + HOUR + timedelta(microseconds=1)),
            ],
        ),
        ([("x", after_cutoff)], [("y", after_cutoff)]),
    ):
        left.deliver(left_rows)
        right.deliver(right_rows)
        query = job.drain(AppendSink(joined_df))
    assert_rows(
        job.read(AppendSink(joined_df)),
        [("early", START, START), ("slow", START, START + HOUR)],
    )
    assert count_state_rows(query) == 2


@pytest.mark.parametrize("in_python", [False, True])
def test_state_survives_restart_and_batch_replay(job, monkeypatch, in_python):
    def update_total(state, rows):
        return ((state or (0,))[0] + int(rows["n"].sum()),)

    rule = (
        PythonRule(update_total, "total long")
        if in_python
        else AggregateRule({"total": F.sum("n")})
    )
    source = ParquetStreamSource(job, "events", "key string, n long")
    sink = SnapshotSink(track_state(source.stream, ["key"], rule), ["key"])
    source.deliver([("a", 1), ("a", 2), ("b", 5)])
    assert_rows(job.run(sink), [("a", 3), ("b", 5)])

    original_merge = KeyedTable.merge

    def fail_before_commit(table, updates_df):
        original_merge(table, updates_df)
        raise InterruptedError

    source.deliver([("a", 10)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", fail_before_commit)
        job.drain(sink)
    assert job.drain(sink).lastProgress.stateOperators[0].numRowsUpdated == 1
    assert_rows(job.read(sink), [("a", 13), ("b", 5)])


@pytest.mark.parametrize("merged", [False, True])
def test_throttle_decisions_are_written_exactly_once_after_failure(
    job, monkeypatch, merged
):
    schema = "request_id long, auth_token string, received_at timestamp_ntz"
    source = ParquetStreamSource(job, "requests", schema)
    sink = streams.throttle(source.stream, most_credit=2 * HOUR, price=HOUR)
    # The auth tokens are dummy values.
    source.deliver([(3, "a", START), (2, "a", START), (1, "a", START), (4, "b", START)])
    job.drain(sink)

    original_merge = KeyedTable.merge

    def fail_before_commit(table, updates_df):
        if merged:
            original_merge(table, updates_df)
        raise InterruptedError

    source.deliver([(5, "a", START + HOUR), (6, "b", START), (7, "", START)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", fail_before_commit)
        job.drain(sink)
    source.deliver([(8, "b", START), (9, "a", START + DAY)])
    decisions_df = job.run(sink).select(
        "request_id", "admitted", F.col("credit_micros") / 3.6e9
    )
    admitted_hours_left = {1: 1.0, 2: 0.0, 4: 1.0, 5: 0.0, 6: 0.0, 9: 1.0}
    assert_rows(
        decisions_df,
        [
            (n, n in admitted_hours_left, admitted_hours_left.get(n, 0.0))
            for n in [*admitted_hours_left, 3, 8]
        ],
    )


def test_active_query_uses_job_name(job):
    source = ParquetStreamSource(job, "events", "n long")
    query = job.start(AppendSink(source.stream), every="100 milliseconds")
    try:
        source.deliver([(1,)])
        query.processAllAvailable()
        assert [active.name for active in job.session.streams.active] == ["under_test"]
    finally:
        query.stop()
    assert_rows(job.read(AppendSink(source.stream)), [(1,)])


def test_replay_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        stored_df = streams.progress_message_intake(
            spark, awkward_dir, output=str(tmp_path)
        )
    assert_matches_sql(stored_df, awkward_dir, streams.PROGRESS_MESSAGE_INTAKE_SQL)

    payload_by_offset = {
        row["msg_offset"]: row["msg_value"]
        for row in read_table_rows(awkward_dir, "topic_records")
    }
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/rows").filter("route = 'quarantine'").collect()
    )
    assert quarantined_rows and all(
        row.msg_value == payload_by_offset[row.msg_offset] for row in quarantined_rows
    )


def test_hot_keys_are_stable_across_restarts(strained, tmp_path):
    def get_hot_keys(skewed_key):
        history_df = strained.range(900).selectExpr(
            f"if(id % 3 = 0, {skewed_key}, id) AS key"
        )
        return StreamJob(strained, "under_test", str(tmp_path)).hot_keys(
            history_df, "key"
        )

    initial_hot_keys = get_hot_keys(-1)
    assert initial_hot_keys and get_hot_keys(-2) == initial_hot_keys

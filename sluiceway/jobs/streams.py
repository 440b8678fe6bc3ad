"""Streaming jobs over the gateway's logs.

Each stream is defined by a function from input streams to a sink, which ``StreamJob.start`` can
run continuously on any source. The accompanying job runs that stream over a stored log until all
input is processed, and returns the sink's contents. Where state must survive a restart, the log is
replayed in two loads with a restart between them.
"""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import lower_hex, split_lines
from sluiceway.functions.times import day_of, micros_between, to_micros
from sluiceway.jobs.exports import REQUEST_MESSAGE_FIELDS, encode_requests
from sluiceway.jobs.gateway import (
    LOAD_CUTOFF,
    PROGRESS_TOPIC,
    is_terminal_status,
    split_at_cutoff,
    volume_aggregates,
)
from sluiceway.jobs.words import TOKEN_POSITIONS_SQL
from sluiceway.operators.joins import skew_join
from sluiceway.operators.skew import HotKeys
from sluiceway.operators.user_code import Columns, State
from sluiceway.operators.words import count_words
from sluiceway.sources import topics
from sluiceway.sources.tables import STREAM_BATCH_BYTES, read_table, stream_table
from sluiceway.sources.triage import RowRouter
from sluiceway.streaming.event_time import (
    closed_windows,
    interval_join,
    aggregate_windows_without_watermark,
)
from sluiceway.streaming.runner import ReplayJob, StreamJob
from sluiceway.streaming.sinks import (
    AppendSink,
    StatefulAppendSink,
    SnapshotSink,
    UpsertSink,
)
from sluiceway.streaming.state import (
    AggregateRule,
    PythonRule,
    deduplicate_stream,
    track_state,
)

HOUR = timedelta(hours=1)
PROGRESS_SCHEMA = "streamJobName string NOT NULL, batchId bigint, inputRows bigint"
MESSAGE_COLUMNS = ["topic", "partition_no", "msg_offset", "msg_key", "msg_value"]
RECORD_COLUMNS = ["record_id", "job_key", "job_status", "emitted_at", "logged_at"]


def validate_progress_messages(messages: DataFrame) -> RowRouter:
    """Decode progress messages, quarantining invalid ones and tombstones with their raw bytes."""
    decoded = topics.decode_and_validate(
        messages, "msg_value", PROGRESS_SCHEMA
    ).withColumns(
        {
            "stream_name": F.col("fields.streamJobName"),
            "batch_id": F.col("fields.batchId"),
            "input_rows": F.col("fields.inputRows"),
        }
    )
    metadata_cols = ["partition_no", "msg_offset", "outcome"]
    return RowRouter(
        decoded,
        good=F.col("outcome") == "ok",
        accepted=[*metadata_cols, "stream_name", "batch_id", "input_rows"],
        quarantined=[*metadata_cols, "msg_key", "msg_value"],
    )


def progress_message_intake(
    spark: SparkSession,
    data_dir: str,
    name: str = "progress_intake",
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Ingest the progress topic into a directory exactly once, quarantining rejected messages."""
    log = read_table(spark, data_dir, "topic_records").filter(
        F.col("topic") == PROGRESS_TOPIC
    )
    job = ReplayJob(spark, name, output)
    messages = job.stream(split_at_cutoff(log, cutoff), MESSAGE_COLUMNS, batch_bytes)
    router = validate_progress_messages(messages)
    return job.run(router).select(*router.accepted)


PROGRESS_MESSAGE_INTAKE_SQL = """
WITH checked AS (
    SELECT *, try(decode(msg_value)::JSON) AS body,
           json_type(body, '$.streamJobName') = 'VARCHAR'
           AND coalesce(json_type(body, '$.batchId'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
           AND coalesce(json_type(body, '$.inputRows'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AS ok,
           if(ok, body, NULL) AS good
    FROM topic_records WHERE topic = 'stream_progress')
SELECT partition_no, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN ok THEN 'ok' ELSE 'bad' END AS outcome,
       good ->> 'streamJobName' AS stream_name, (good ->> 'batchId')::BIGINT AS batch_id,
       (good ->> 'inputRows')::BIGINT AS input_rows
FROM checked
"""


def total_words(files: DataFrame) -> SnapshotSink:
    lines = files.select(F.explode(split_lines(F.col("file_text"))).alias("value"))
    return SnapshotSink(count_words(lines), ["word"])


def running_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running word counts as text files arrive."""
    files = read_table(spark, data_dir, "text_files")
    # Files have no arrival timestamp, so assign each to a load by hashing its ID.
    in_first_load = F.hash("file_id") < 0
    job = ReplayJob(spark, "running_words", output)
    stream = job.stream(
        [files.filter(in_first_load), files.filter(~in_first_load)], ["file_text"]
    )
    return job.run(total_words(stream))


RUNNING_WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS cnt FROM ({TOKEN_POSITIONS_SQL}) GROUP BY word"
)


def aggregate_hourly_volume(accesses: DataFrame) -> SnapshotSink:
    keys = ["window_start", "access_kind"]
    hourly = aggregate_windows_without_watermark(
        accesses, "accessed_at", HOUR, volume_aggregates(), keys=["access_kind"]
    )
    return SnapshotSink(
        hourly.select(*keys, "window_end", "accesses", "total_bytes"), keys
    )


def hourly_access_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly read and write volumes, including arbitrarily late rows."""
    job = StreamJob(spark, "hourly_volume", output)
    return job.run(
        aggregate_hourly_volume(stream_table(job.session, data_dir, "table_accesses"))
    )


HOURLY_ACCESS_VOLUME_SQL = """
SELECT date_trunc('hour', accessed_at) AS window_start, access_kind,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS accesses,
       sum(n_bytes)::BIGINT AS total_bytes
FROM table_accesses WHERE accessed_at IS NOT NULL GROUP BY 1, 2
"""


def compute_failure_rates(records: DataFrame) -> SnapshotSink:
    failure_count = F.count_if(F.col("job_status") == "ERROR")
    aggregates = [
        F.count("*").alias("ended"),
        failure_count.alias("failed"),
        (failure_count / F.count("*")).alias("failure_rate"),
        F.max("take_time").alias("max_seconds"),
    ]
    windows = aggregate_windows_without_watermark(
        records.filter(is_terminal_status()),
        "emitted_at",
        2 * HOUR,
        aggregates,
        slide=HOUR,
    )
    return SnapshotSink(windows, ["window_start"])


def sliding_failure_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the job failure rate over two-hour windows that slide every hour."""
    job = StreamJob(spark, "failure_rate", output)
    return job.run(
        compute_failure_rates(stream_table(job.session, data_dir, "job_records"))
    )


SLIDING_FAILURE_RATE_SQL = """
SELECT window_start, window_start + INTERVAL 2 HOURS AS window_end, count(*) AS ended,
       count(*) FILTER (job_status = 'ERROR') AS failed, failed / ended AS failure_rate,
       max(take_time) AS max_seconds
FROM (SELECT *, date_trunc('hour', emitted_at) - to_hours(unnest([0, 1])) AS window_start
      FROM job_records WHERE job_status IN ('FINISH', 'ERROR'))
GROUP BY window_start
"""


def aggregate_closed_windows(accesses: DataFrame, duration: timedelta) -> AppendSink:
    """Aggregate access volume in tumbling windows, with a watermark delay of one window."""
    return AppendSink(
        closed_windows(
            accesses, "accessed_at", duration, volume_aggregates(), delay=duration
        )
    )


def closed_access_windows(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 10,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Append each window's access volume once it closes, dropping rows that arrive afterwards."""
    loads = split_at_cutoff(read_table(spark, data_dir, "table_accesses"), cutoff)
    job = ReplayJob(spark, "closed_windows", output)
    accesses = job.stream(loads, ["accessed_at", "n_bytes"])
    return job.run(
        aggregate_closed_windows(accesses, timedelta(minutes=window_minutes))
    )


CLOSED_ACCESS_WINDOWS_SQL = """
SELECT window_start, window_end, count(*) AS accesses, sum(n_bytes)::BIGINT AS total_bytes
FROM (SELECT n_bytes, logged_at < '2024-03-01' AS comes_first,
             time_bucket(INTERVAL 10 MINUTES, accessed_at) AS window_start,
             window_start + INTERVAL 10 MINUTES AS window_end,
             max(accessed_at) FILTER (comes_first) OVER () - INTERVAL 10 MINUTES AS first_mark,
             max(accessed_at) OVER () - INTERVAL 10 MINUTES AS last_mark
      FROM table_accesses)
WHERE window_end <= last_mark AND (comes_first OR coalesce(window_end > first_mark, true))
GROUP BY 1, 2
"""


def enrich_accesses(accesses: DataFrame, data_dir: str) -> AppendSink:
    """Join accesses to account and table metadata, sampling the stored log to detect hot keys."""
    spark = accesses.sparkSession
    history = read_table(spark, data_dir, "table_accesses")
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", "user_name", "team"
    )
    table_names = read_table(spark, data_dir, "catalog_tables").select(
        "table_id", "db_name", "tbl_name"
    )
    with_accounts = skew_join(
        accesses, accounts, ["account_id"], "left", sample_from=history
    )
    enriched = skew_join(
        with_accounts, table_names, ["table_id"], "left", sample_from=history
    )
    return AppendSink(
        enriched.select(
            "access_id", "n_bytes", "user_name", "team", "db_name", "tbl_name"
        )
    )


def enriched_access_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each access to a directory, enriched with its account's team and its table's name."""
    job = StreamJob(spark, "enriched_accesses", output)
    accesses = stream_table(job.session, data_dir, "table_accesses")
    projected = accesses.select("access_id", "account_id", "table_id", "n_bytes")
    return job.run(enrich_accesses(projected, data_dir))


ENRICHED_ACCESS_STREAM_SQL = """
SELECT access_id, n_bytes, user_name, team, db_name, tbl_name
FROM table_accesses LEFT JOIN accounts USING (account_id) LEFT JOIN catalog_tables USING (table_id)
"""


def join_request_outcomes(
    requests: DataFrame,
    records: DataFrame,
    max_lateness: timedelta,
    hot_jobs: HotKeys | None = None,
) -> AppendSink:
    """Join requests to job outcomes emitted within the following hour.

    Records logged more than ``max_lateness`` after their event time are dropped.
    """
    is_on_time = F.col("logged_at") - F.col("emitted_at") <= F.lit(max_lateness)
    outcomes = records.filter(is_terminal_status() & is_on_time)
    joined = interval_join(
        requests,
        outcomes,
        "job_key",
        "received_at",
        "emitted_at",
        HOUR,
        max_lateness,
        hot_jobs,
    )
    delay = micros_between(F.col("received_at"), F.col("emitted_at")).alias(
        "delay_micros"
    )
    return AppendSink(
        joined.select("request_id", "record_id", "job_key", "job_status", delay)
    )


def prompt_outcomes(
    spark: SparkSession,
    data_dir: str,
    lateness_days: int = 7,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Join the request stream to the stream of job outcomes that follow within an hour."""
    request_loads = split_at_cutoff(
        read_table(spark, data_dir, "instructions"), cutoff, "received_at"
    )
    log = read_table(spark, data_dir, "job_records")
    job = ReplayJob(spark, "prompt_outcomes", output)
    requests = job.stream(request_loads, ["request_id", "job_key", "received_at"])
    records = job.stream(split_at_cutoff(log, cutoff), RECORD_COLUMNS)
    hot_jobs = job.hot_keys(log.filter(is_terminal_status()), "job_key")
    return job.run(
        join_request_outcomes(
            requests, records, timedelta(days=lateness_days), hot_jobs
        )
    )


PROMPT_OUTCOMES_SQL = """
SELECT request_id, record_id, job_key, job_status,
       epoch_us(emitted_at) - epoch_us(received_at) AS delay_micros
FROM instructions JOIN job_records USING (job_key)
WHERE job_status IN ('FINISH', 'ERROR') AND logged_at <= emitted_at + INTERVAL 7 DAYS
  AND emitted_at BETWEEN received_at AND received_at + INTERVAL 1 HOUR
"""


def life_cycle_rule() -> AggregateRule:
    """Return the rule that derives a job's state from its records, regardless of arrival order."""
    final_record = F.max(
        F.when(is_terminal_status(), F.struct("emitted_at", "record_id", "job_status"))
    )
    return AggregateRule(
        {
            "records": F.count("*"),
            "acknowledged": F.bool_or(F.col("job_status") == "RUNNING"),
            "first_emitted_at": F.min("emitted_at"),
            "outcome": F.coalesce(final_record["job_status"], F.lit("RUNNING")),
            "ended_at": final_record["emitted_at"],
        }
    )


def track_job_states(
    records: DataFrame,
    rule: AggregateRule | PythonRule,
    hot_records: HotKeys | None = None,
) -> SnapshotSink:
    """Deduplicate the records, then update each job's state using ``rule``.

    Deduplication uses separate state keyed by record ID, so per-job state stays a fixed size.
    """
    deduplicated = deduplicate_stream(
        records.filter(F.col("job_key") != ""), "record_id", hot_records
    )
    return SnapshotSink(track_state(deduplicated, ["job_key"], rule), ["job_key"])


def job_life_cycles(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Track each job's life cycle from the stream of job records."""
    log = read_table(spark, data_dir, "job_records")
    job = ReplayJob(spark, "life_cycles", output)
    records = job.stream(split_at_cutoff(log, cutoff), RECORD_COLUMNS)
    return job.run(
        track_job_states(records, life_cycle_rule(), job.hot_keys(log, "record_id"))
    )


JOB_LIFE_CYCLES_SQL = """
SELECT job_key, count(DISTINCT record_id) AS records,
       bool_or(job_status = 'RUNNING') AS acknowledged,
       min(emitted_at) AS first_emitted_at,
       coalesce(last(job_status ORDER BY emitted_at, record_id)
                    FILTER (job_status IN ('FINISH', 'ERROR')), 'RUNNING') AS outcome,
       max(emitted_at) FILTER (job_status IN ('FINISH', 'ERROR')) AS ended_at
FROM job_records WHERE job_key <> '' GROUP BY 1
"""


def throttle(
    requests: DataFrame, most_credit: timedelta, price: timedelta
) -> StatefulAppendSink:
    """Apply a token bucket rate limit per auth token.

    Each bucket starts at its capacity, ``most_credit``, and refills with elapsed event time.
    A request is admitted and consumes ``price`` if that much credit is available. Rejected
    requests consume no credit.
    """
    capacity = to_micros(most_credit)
    cost = to_micros(price)

    def apply_rate_limit(
        batch: pa.RecordBatch, state: State | None
    ) -> tuple[Columns, State]:
        timestamps = batch["received_at"].cast(pa.int64()).to_numpy().tolist()
        credit, last_ts = (
            (state["credit"], state["last"]) if state else (capacity, timestamps[0])
        )
        admitted, balances = [], []
        for ts in timestamps:
            # An out-of-order request in a later batch does not refill the bucket.
            credit = min(credit + max(ts - last_ts, 0), capacity)
            last_ts = max(ts, last_ts)
            admitted.append(credit >= cost)
            credit -= cost * admitted[-1]
            balances.append(credit)
        request_cols = {name: batch[name] for name in ("request_id", "auth_token")}
        decision_cols = {"admitted": admitted, "credit_micros": balances}
        return request_cols | decision_cols, {"credit": credit, "last": last_ts}

    return StatefulAppendSink(
        requests.filter(F.col("auth_token") != ""),
        keys=["auth_token"],
        order=["received_at", "request_id"],
        decide=apply_rate_limit,
        state_schema="credit bigint, last bigint",
        output_schema="request_id long, auth_token string, admitted boolean, credit_micros long",
    )


def throttled_requests(
    spark: SparkSession,
    data_dir: str,
    capacity_hours: int = 24,
    cost_hours: int = 4,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Mark incoming requests as admitted or rejected under a per-client rate limit."""
    request_loads = split_at_cutoff(
        read_table(spark, data_dir, "instructions"), cutoff, "received_at"
    )
    job = ReplayJob(spark, "request_throttle", output)
    requests = job.stream(request_loads, ["request_id", "auth_token", "received_at"])
    return job.run(throttle(requests, capacity_hours * HOUR, cost_hours * HOUR))


THROTTLED_REQUESTS_SQL = """
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT request_id, auth_token, row_number() OVER w AS turn,
           epoch_us(received_at) - epoch_us(lag(received_at) OVER w) AS pause
    FROM instructions WHERE auth_token <> ''
    WINDOW w AS (PARTITION BY auth_token ORDER BY received_at, request_id)),
walk AS (
    SELECT request_id, auth_token, turn, 86400000000 AS found FROM turns WHERE turn = 1
    UNION ALL
    SELECT t.request_id, t.auth_token, t.turn,
           least(86400000000, if(found >= 14400000000, found - 14400000000, found) + pause)
    FROM walk JOIN turns t ON t.auth_token = walk.auth_token AND t.turn = walk.turn + 1)
SELECT request_id, auth_token, found >= 14400000000 AS admitted,
       if(admitted, found - 14400000000, found) AS credit_micros
FROM walk
"""


def upsert_latest_messages(messages: DataFrame) -> UpsertSink:
    """Upsert the latest message for each key.

    Tombstones are retained so that older messages cannot restore a deleted key.
    """
    keyed = messages.filter(F.col("msg_key").isNotNull())
    return UpsertSink(
        keyed, keys=["topic", "partition_no", "msg_key"], order=["msg_offset"]
    )


def latest_messages(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Maintain the latest value per message key. A tombstone (null value) deletes its key."""
    loads = split_at_cutoff(read_table(spark, data_dir, "topic_records"), cutoff)
    job = ReplayJob(spark, "latest_messages", output)
    table = job.run(upsert_latest_messages(job.stream(loads, MESSAGE_COLUMNS)))
    return table.filter(F.col("msg_value").isNotNull()).select(
        "topic",
        "partition_no",
        lower_hex(F.col("msg_key")).alias("key_hex"),
        "msg_offset",
        F.md5("msg_value").alias("value_md5"),
    )


LATEST_MESSAGES_SQL = """
SELECT topic, partition_no, lower(hex(msg_key)) AS key_hex, msg_offset, md5(msg_value) AS value_md5
FROM topic_records WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_key ORDER BY msg_offset DESC) = 1
    AND msg_value IS NOT NULL
"""


def request_message_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode incoming requests as broker messages, then count the messages per topic and day."""
    job = StreamJob(spark, "request_messages", output)
    requests = stream_table(job.session, data_dir, "instructions")
    messages = job.run(AppendSink(encode_requests(requests)))
    decoded = topics.decode(messages, requests.select(REQUEST_MESSAGE_FIELDS).schema)
    return decoded.groupBy("topic", day_of("received_at").alias("request_day")).agg(
        F.count("*").alias("messages"), F.count("key_text").alias("keyed_messages")
    )


REQUEST_MESSAGE_STREAM_SQL = """
SELECT 'requests' AS topic, received_at::DATE AS request_day, count(*) AS messages,
       count(job_key) AS keyed_messages
FROM instructions GROUP BY 2
"""

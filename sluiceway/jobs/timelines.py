"""Window function jobs over the ordered rows of each user, table, account or engine."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import micros_between
from sluiceway.jobs.gateway import (
    DEFAULT_WORKERS,
    engine_from_job_key,
    is_terminal_status,
)
from sluiceway.operators import windows as W
from sluiceway.operators.intervals import (
    add_rolling_count,
    sessionize,
    compute_peak_overlap,
)
from sluiceway.sources.tables import read_table


def slowest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's finished jobs by descending duration and flag the top three."""
    finished_jobs = (
        read_table(spark, data_dir, "job_records")
        .filter(F.col("job_status") == "FINISH")
        .select(
            "record_id",
            "user_name",
            "take_time",
            F.bitwise_not("take_time").alias("speed"),
        )
    )
    user_window = W.SlicedWindow(finished_jobs, ["user_name"], ["speed", "record_id"])
    with_ties = user_window.add(finished_jobs.distinct(), ties=1, tie_no=W.row_number())
    ranked = user_window.add(
        with_ties,
        row_no=W.row_number(),
        dense_no=W.running_sum((F.col("tie_no") == 1).cast("int")),
        jobs=W.group_size(),
    )
    row_no, job_count = F.col("row_no"), F.col("jobs")
    slower_count = row_no - F.col("tie_no")
    return ranked.select(
        "record_id",
        "user_name",
        "take_time",
        row_no,
        (slower_count + 1).alias("rank_no"),
        "dense_no",
        (slower_count / F.greatest(job_count - 1, F.lit(1))).alias("rank_share"),
        W.tile(row_no, job_count, 4).alias("quartile"),
        (row_no <= 3).alias("top_three"),
    )


SLOWEST_JOBS_SQL = """
SELECT record_id, user_name, take_time, row_number() OVER each_row AS row_no,
       rank() OVER by_time AS rank_no, dense_rank() OVER by_time AS dense_no,
       percent_rank() OVER by_time AS rank_share, (ntile(4) OVER each_row)::INT AS quartile,
       row_no <= 3 AS top_three
FROM (SELECT DISTINCT * FROM job_records WHERE job_status = 'FINISH')
WINDOW by_time AS (PARTITION BY user_name ORDER BY take_time DESC),
       each_row AS (PARTITION BY user_name ORDER BY take_time DESC, record_id)
"""


def access_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each access, find the previous access, next access and last prior write to its table."""
    access_id = F.col("access_id")
    accessed_at = F.col("accessed_at")
    accesses = (
        read_table(spark, data_dir, "table_accesses")
        .filter(F.col("table_id").isNotNull() & accessed_at.isNotNull())
        .select(
            access_id,
            "table_id",
            accessed_at,
            (F.col("access_kind") == "write").alias("is_write"),
        )
    )
    table_window = W.SlicedWindow(accesses, ["table_id"], ["accessed_at", "access_id"])
    with_ties = table_window.add(
        accesses.distinct(), ties=1, tie_no=W.row_number(), tie_size=W.group_size()
    )
    with_neighbours = table_window.add(
        with_ties,
        before=W.lag(F.struct(access_id, accessed_at)),
        next_id=W.lead(access_id),
        first_id=W.first(access_id),
        last_write_id=W.previous_non_null(F.when(F.col("is_write"), access_id)),
        row_no=W.row_number(),
        rows=W.group_size(),
    )
    last_peer_row_no = F.col("row_no") - F.col("tie_no") + F.col("tie_size")
    return with_neighbours.select(
        access_id,
        "table_id",
        F.col("before.access_id").alias("previous_id"),
        "next_id",
        micros_between(F.col("before.accessed_at"), accessed_at).alias("gap_micros"),
        "first_id",
        "last_write_id",
        (last_peer_row_no / F.col("rows")).alias("time_share"),
    )


ACCESS_NEIGHBOURS_SQL = """
SELECT access_id, table_id, lag(access_id) OVER w AS previous_id, lead(access_id) OVER w AS next_id,
       epoch_us(accessed_at) - epoch_us(lag(accessed_at) OVER w) AS gap_micros,
       first_value(access_id) OVER w AS first_id,
       last_value(if(access_kind = 'write', access_id, NULL) IGNORE NULLS)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_write_id,
       cume_dist() OVER (PARTITION BY table_id ORDER BY accessed_at) AS time_share
FROM (SELECT DISTINCT * FROM table_accesses WHERE table_id IS NOT NULL AND accessed_at IS NOT NULL)
WINDOW w AS (PARTITION BY table_id ORDER BY accessed_at, access_id)
"""


def running_account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's running charge, moving average size and 24-hour count per access."""
    accessed_at = F.col("accessed_at")
    accesses = (
        read_table(spark, data_dir, "table_accesses")
        .filter(F.col("account_id").isNotNull() & accessed_at.isNotNull())
        .select("access_id", "account_id", accessed_at, "charge", "n_bytes")
    )
    account_window = W.SlicedWindow(
        accesses, ["account_id"], ["accessed_at", "access_id"]
    )
    running_usage = account_window.add(
        accesses.distinct(),
        charged=W.running_sum(F.col("charge")),
        sizes=W.trailing_values(F.col("n_bytes"), 5),
    )
    sizes = F.array_compact("sizes")
    size_sum = F.aggregate(
        sizes, F.lit(0).cast("decimal(38,0)"), lambda total, size: total + size
    )
    metrics = {
        "running_charge": F.zeroifnull("charged").cast("decimal(22,4)"),
        "recent_mean_bytes": F.try_divide(size_sum.cast("double"), F.size(sizes)),
    }
    with_metrics = running_usage.withColumns(metrics).drop(
        "charge", "n_bytes", "charged", "sizes"
    )
    with_counts = add_rolling_count(
        account_window, with_metrics, timedelta(days=1), "day_accesses"
    )
    return with_counts.select("access_id", "account_id", *metrics, "day_accesses")


RUNNING_ACCOUNT_USAGE_SQL = """
SELECT access_id, account_id, (sum(coalesce(charge, 0)) OVER w)::DECIMAL(22,4) AS running_charge,
       avg(n_bytes) OVER (w ROWS 4 PRECEDING) AS recent_mean_bytes,
       count(*) OVER (PARTITION BY account_id ORDER BY accessed_at
                      RANGE INTERVAL 24 HOURS PRECEDING) AS day_accesses
FROM (SELECT DISTINCT * FROM table_accesses)
WHERE account_id IS NOT NULL AND accessed_at IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY accessed_at, access_id)
"""


def client_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each client's requests using an inactivity gap of ``gap_minutes``."""
    requests = (
        read_table(spark, data_dir, "instructions")
        .filter(F.col("auth_token") != "")
        .select("request_id", "auth_token", "received_at", "engine_info")
    )
    gap = timedelta(minutes=gap_minutes)
    sessionized = sessionize(requests, ["auth_token"], "received_at", "request_id", gap)
    return sessionized.groupBy("auth_token", "session_no").agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("requests"),
        F.count_distinct("engine_info").alias("engines_used"),
    )


CLIENT_SESSIONS_SQL = """
WITH paced AS (
    SELECT *, coalesce(received_at - lag(received_at) OVER (
        PARTITION BY auth_token ORDER BY received_at) > INTERVAL 30 MINUTES, true) AS opens
    FROM instructions WHERE auth_token <> ''),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY auth_token ORDER BY received_at) AS session_no
    FROM paced)
SELECT auth_token, session_no, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS requests, count(DISTINCT engine_info) AS engines_used
FROM numbered GROUP BY 1, 2
"""


def engine_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engine's peak job concurrency and whether it exceeds the worker count."""
    runs = (
        read_table(spark, data_dir, "job_records")
        .filter(is_terminal_status() & (F.col("emitted_at") > F.col("start_time")))
        .withColumn("engine_info", engine_from_job_key())
        .withColumnsRenamed({"start_time": "start", "emitted_at": "end"})
    )
    peaks = compute_peak_overlap(runs, ["engine_info"], "record_id")
    engines = read_table(spark, data_dir, "engines").join(peaks, "engine_info", "left")
    return engines.fillna(
        {"n_spans": 0, "peak": 0, "parallelism": DEFAULT_WORKERS}
    ).select(
        "engine_id",
        F.col("n_spans").alias("runs"),
        F.col("peak").alias("peak_jobs"),
        "peak_at",
        (F.col("peak") > F.col("parallelism")).alias("overloaded"),
    )


ENGINE_PEAKS_SQL = """
WITH runs AS (
    SELECT DISTINCT record_id, regexp_replace(job_key, '_[^_]*$', '') AS engine_info, start_time,
           emitted_at
    FROM job_records
    WHERE job_status IN ('FINISH', 'ERROR') AND emitted_at > start_time AND contains(job_key, '_')),
starts AS (
    SELECT a.engine_info, a.start_time, count(*) AS running
    FROM runs a JOIN runs b ON a.engine_info = b.engine_info
        AND b.start_time <= a.start_time AND a.start_time < b.emitted_at
    GROUP BY a.record_id, 1, 2)
SELECT engine_id, count(running) AS runs, coalesce(max(running), 0) AS peak_jobs,
       first(start_time ORDER BY running DESC, start_time) AS peak_at,
       peak_jobs > coalesce(parallelism, 6) AS overloaded
FROM engines LEFT JOIN starts USING (engine_info) GROUP BY engine_id, parallelism
"""


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered messages and offset gaps for each topic partition."""
    keys = ["topic", "partition_no"]
    offset = F.col("msg_offset")
    messages = read_table(spark, data_dir, "topic_records")
    offsets = W.SlicedWindow(messages, keys, ["msg_offset"]).add(
        messages.groupBy(*keys, offset).count(), before=W.lag(offset)
    )
    gap = F.zeroifnull(offset - F.col("before") - 1)
    return offsets.groupBy(keys).agg(
        F.sum("count").alias("deliveries"),
        F.sum(F.col("count") - 1).alias("redelivered"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count_if(gap > 0).alias("gaps"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("largest_gap"),
    )


OFFSET_AUDIT_SQL = """
SELECT topic, partition_no, count(*) AS deliveries,
       count(*) - count(DISTINCT msg_offset) AS redelivered, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap
FROM (SELECT *, greatest(0, msg_offset - 1 - lag(msg_offset) OVER (
                    PARTITION BY topic, partition_no ORDER BY msg_offset)) AS gap
      FROM topic_records)
GROUP BY 1, 2
"""

"""Joins and set operations across the log and registry tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import day_of, micros_between, timestamp_ntz_literal
from sluiceway.jobs.gateway import (
    DEFAULT_ENGINE_TAG,
    DEFAULT_WORKERS,
    engine_from_job_key,
    is_terminal_status,
)
from sluiceway.operators.intervals import count_points_in_intervals
from sluiceway.operators.joins import skew_join, blocked_cross_join
from sluiceway.session import cut_lineage
from sluiceway.sources.buckets import join_cobucketed, write_cobucketed
from sluiceway.sources.catalog import create_scratch_database
from sluiceway.sources.tables import read_table

EARLIER_MONTH = date(2024, 2, 1)
LATER_MONTH = date(2024, 3, 1)


def job_trace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per job and day across the request, job record and table access logs."""

    def read_job_days(table: str, time_col: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            "job_key", day_of(time_col).alias("seen_day")
        )

    job_days = (
        read_job_days("instructions", "received_at")
        .union(read_job_days("job_records", "emitted_at"))
        .union(read_job_days("table_accesses", "accessed_at"))
    )
    return job_days.groupBy("job_key", "seen_day").agg(
        F.count("*").alias("occurrences")
    )


JOB_TRACE_DAYS_SQL = """
SELECT job_key, seen_day, count(*) AS occurrences
FROM (SELECT job_key, received_at::DATE AS seen_day FROM instructions
      UNION ALL SELECT job_key, emitted_at::DATE FROM job_records
      UNION ALL SELECT job_key, accessed_at::DATE FROM table_accesses)
GROUP BY 1, 2
"""


def _distinct_pairs_in_month(accesses: DataFrame, month: date) -> DataFrame:
    """Return the month's (account, table) pairs, deduplicated so that each is compared once."""
    start = timestamp_ntz_literal(month.replace(day=1))
    accessed_at = F.col("accessed_at")
    month_accesses = accesses.filter(
        (accessed_at >= start) & (accessed_at < start + F.expr("INTERVAL 1 MONTH"))
    )
    return month_accesses.select("account_id", "table_id").distinct()


def continued_table_use(
    spark: SparkSession,
    data_dir: str,
    earlier: date = EARLIER_MONTH,
    later: date = LATER_MONTH,
) -> DataFrame:
    """Return the (account, table) pairs with accesses in both months."""
    accesses = read_table(spark, data_dir, "table_accesses")
    return _distinct_pairs_in_month(accesses, earlier).intersect(
        _distinct_pairs_in_month(accesses, later)
    )


CONTINUED_TABLE_USE_SQL = """
SELECT account_id, table_id FROM table_accesses WHERE strftime(accessed_at, '%Y-%m') = '2024-02'
INTERSECT
SELECT account_id, table_id FROM table_accesses WHERE strftime(accessed_at, '%Y-%m') = '2024-03'
"""


def lapsed_table_use(
    spark: SparkSession,
    data_dir: str,
    earlier: date = EARLIER_MONTH,
    later: date = LATER_MONTH,
) -> DataFrame:
    """Return the (account, table) pairs with accesses in the earlier month but not the later."""
    accesses = read_table(spark, data_dir, "table_accesses")
    return _distinct_pairs_in_month(accesses, earlier).subtract(
        _distinct_pairs_in_month(accesses, later)
    )


LAPSED_TABLE_USE_SQL = """
SELECT account_id, table_id FROM table_accesses WHERE strftime(accessed_at, '%Y-%m') = '2024-02'
EXCEPT
SELECT account_id, table_id FROM table_accesses WHERE strftime(accessed_at, '%Y-%m') = '2024-03'
"""


def finished_job_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each access to a catalog table by a finished job, with the job's user and duration."""
    accesses = (
        read_table(spark, data_dir, "table_accesses")
        .filter(F.col("job_key").isNotNull() & F.col("table_id").isNotNull())
        .select("access_id", "job_key", "table_id", "n_bytes")
    )
    finished_jobs = (
        read_table(spark, data_dir, "job_records")
        .filter(F.col("job_status") == "FINISH")
        .select("record_id", "job_key", "user_name", "take_time")
    )
    tables = read_table(spark, data_dir, "catalog_tables").select(
        "table_id", "db_name", "tbl_name"
    )
    enriched = skew_join(
        accesses.distinct(), tables, ["table_id"], sample_from=accesses
    )
    return skew_join(
        enriched, finished_jobs.distinct(), ["job_key"], sample_from=accesses
    ).select(
        "access_id",
        "record_id",
        "user_name",
        "take_time",
        "db_name",
        "tbl_name",
        "n_bytes",
    )


FINISHED_JOB_ACCESSES_SQL = """
SELECT DISTINCT access_id, record_id, user_name, take_time, db_name, tbl_name, n_bytes
FROM table_accesses JOIN job_records USING (job_key) JOIN catalog_tables USING (table_id)
WHERE job_status = 'FINISH'
"""


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each table as present in the catalog, the access log or both."""
    accesses = read_table(spark, data_dir, "table_accesses")
    access_stats = accesses.groupBy("table_id").agg(
        F.count_distinct("access_id").alias("accesses"),
        F.max("accessed_at").alias("last_accessed_at"),
    )
    catalog_tables = read_table(spark, data_dir, "catalog_tables").select(
        "table_id", "tbl_name"
    )
    presence = (
        F.when(F.col("accesses").isNull(), "catalog_only")
        .when(F.col("tbl_name").isNull(), "log_only")
        .otherwise("both")
    )
    return catalog_tables.join(access_stats, "table_id", "full").select(
        "table_id",
        presence.alias("presence"),
        "tbl_name",
        "accesses",
        "last_accessed_at",
    )


CATALOG_RECONCILIATION_SQL = """
SELECT table_id,
       CASE WHEN count(access_id) = 0 THEN 'catalog_only'
            WHEN tbl_name IS NULL THEN 'log_only' ELSE 'both' END AS presence,
       tbl_name, nullif(count(DISTINCT access_id), 0) AS accesses,
       max(accessed_at) AS last_accessed_at
FROM catalog_tables FULL JOIN table_accesses USING (table_id) GROUP BY table_id, tbl_name
"""


def request_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request ``ended`` if its job has a terminal record, and ``open`` otherwise.

    A left join to the distinct ended job keys performs a semi join and an anti join in one pass.
    """
    requests = read_table(spark, data_dir, "instructions").select(
        "request_id", "job_key"
    )
    ended_keys = (
        read_table(spark, data_dir, "job_records")
        .filter(is_terminal_status())
        .select("job_key")
    )
    progress_lookup = ended_keys.distinct().withColumn("progress", F.lit("ended"))
    joined = skew_join(requests, progress_lookup, ["job_key"], "left")
    return joined.select("request_id", "job_key", "progress").fillna(
        {"progress": "open"}
    )


REQUEST_PROGRESS_SQL = """
SELECT request_id, job_key,
       if(job_key IN (SELECT job_key FROM job_records WHERE job_status IN ('FINISH', 'ERROR')),
          'ended', 'open') AS progress
FROM instructions
"""


def engine_database_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accesses for every (engine, database) pair, filling unused pairs with 0."""
    engines = read_table(spark, data_dir, "engines").select("engine_id")
    tables = read_table(spark, data_dir, "catalog_tables").select("table_id", "db_name")
    counts_by_table = (
        read_table(spark, data_dir, "table_accesses")
        .groupBy("engine_id", "table_id")
        .agg(F.count_distinct("access_id").alias("accesses"))
    )
    counts_by_db = (
        counts_by_table.join(tables, "table_id")
        .groupBy("engine_id", "db_name")
        .agg(F.sum("accesses").alias("accesses"))
    )
    all_pairs = blocked_cross_join(engines, tables.select("db_name").distinct())
    return all_pairs.join(counts_by_db, ["engine_id", "db_name"], "left").fillna(
        {"accesses": 0}
    )


ENGINE_DATABASE_GRID_SQL = """
SELECT engine_id, db_name, count(DISTINCT access_id) AS accesses
FROM (SELECT engine_id, unnest((SELECT list(DISTINCT db_name) FROM catalog_tables)) AS db_name
      FROM engines)
LEFT JOIN (SELECT * FROM table_accesses JOIN catalog_tables USING (table_id))
    USING (engine_id, db_name)
GROUP BY 1, 2
"""


def load_during_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed job, count the requests its engine received while the job was running."""
    failures = cut_lineage(
        read_table(spark, data_dir, "job_records")
        .filter(F.col("job_status") == "ERROR")
        .select(
            F.col("record_id").alias("id"),
            engine_from_job_key().alias("engine_info"),
            F.col("start_time").alias("start"),
            F.col("emitted_at").alias("end"),
        )
        .distinct()
    )
    requests = read_table(spark, data_dir, "instructions").withColumnsRenamed(
        {"request_id": "id", "received_at": "at"}
    )
    return count_points_in_intervals(failures, requests, ["engine_info"]).select(
        F.col("id").alias("record_id"),
        "engine_info",
        F.col("n_points").alias("requests_during"),
        F.col("last_point").alias("last_received_at"),
    )


LOAD_DURING_FAILURES_SQL = """
SELECT record_id, f.engine_info, count(request_id) AS requests_during,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT record_id, start_time, emitted_at,
             if(contains(job_key, '_'), regexp_replace(job_key, '_[^_]*$', ''), NULL) AS engine_info
      FROM job_records WHERE job_status = 'ERROR') f
LEFT JOIN instructions i
    ON i.engine_info = f.engine_info AND received_at >= start_time AND received_at < emitted_at
GROUP BY 1, 2
"""


def accesses_with_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each access with its engine's address, tag and parallelism.

    The engine registry is broadcast if it is small enough.
    """
    engines = read_table(spark, data_dir, "engines").fillna(
        {"engine_tag": DEFAULT_ENGINE_TAG, "parallelism": DEFAULT_WORKERS}
    )
    accesses = read_table(spark, data_dir, "table_accesses").select(
        "access_id", "engine_id"
    )
    enriched = skew_join(accesses, engines, ["engine_id"], "left")
    return enriched.select("access_id", *engines.columns)


ACCESSES_WITH_ENGINE_SQL = """
SELECT access_id, engine_id, engine_info, engine_tag, parallelism
FROM table_accesses LEFT JOIN (
    SELECT engine_id, engine_info, coalesce(engine_tag, 'default') AS engine_tag,
           coalesce(parallelism, 6) AS parallelism
    FROM engines) USING (engine_id)
"""


def record_delays(
    spark: SparkSession,
    data_dir: str,
    num_buckets: int | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write requests and job records bucketed by job key, and compute request-to-record delays."""
    database = database or create_scratch_database(spark, "bucketed")
    requests_table = f"{database}.instructions"
    records_table = f"{database}.job_records"
    tables = {
        requests_table: read_table(spark, data_dir, "instructions"),
        records_table: read_table(spark, data_dir, "job_records"),
    }
    write_cobucketed(tables, "job_key", num_buckets)
    delay = micros_between(F.col("received_at"), F.col("emitted_at")).alias(
        "delay_micros"
    )
    joined = join_cobucketed(spark, requests_table, records_table, "job_key")
    return joined.select("job_key", "request_id", "record_id", "job_status", delay)


RECORD_DELAYS_SQL = """
SELECT job_key, request_id, record_id, job_status,
       epoch_us(emitted_at) - epoch_us(received_at) AS delay_micros
FROM instructions JOIN job_records USING (job_key)
"""

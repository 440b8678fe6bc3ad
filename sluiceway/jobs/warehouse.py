"""Jobs that load and restate warehouse tables and control their file layout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import day_of
from sluiceway.jobs.gateway import LOAD_CUTOFF, split_at_cutoff, volume_aggregates
from sluiceway.session import make_scratch_path
from sluiceway.sources import catalog, layout
from sluiceway.sources.gates import (
    ForbiddenConditionRule,
    ForeignKeyRule,
    validate_and_publish_loads,
)
from sluiceway.sources.tables import read_table


def account_tables(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 1, 1),
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load a managed table of all accounts in two batches and an external table of funded ones."""
    database = database or catalog.create_scratch_database(spark, "accounts")
    managed_table = f"{database}.all_accounts"
    external_table = f"{database}.funded_accounts"
    accounts = read_table(spark, data_dir, "accounts")
    columns = ["account_id", "user_name", "team", "budget"]

    initial_load, incremental_load = split_at_cutoff(accounts, cutoff, "created_at")
    catalog.create_table(initial_load.select(columns), managed_table)
    catalog.insert(incremental_load.select(columns), managed_table)

    location = output or make_scratch_path(spark, "funded_accounts")
    catalog.create_table(accounts.select(columns), external_table, location=location)
    catalog.insert(
        accounts.filter(F.col("budget") > 0).select(columns),
        external_table,
        overwrite=True,
    )

    def read_with_label(table: str, label: str) -> DataFrame:
        return spark.table(table).select(F.lit(label).alias("stored_in"), *columns)

    return read_with_label(managed_table, "managed").union(
        read_with_label(external_table, "external")
    )


ACCOUNT_TABLES_SQL = """
SELECT 'managed' AS stored_in, account_id, user_name, team, budget FROM accounts
UNION ALL
SELECT 'external', account_id, user_name, team, budget FROM accounts WHERE budget > 0
"""


def weekly_engine_volume(
    spark: SparkSession,
    data_dir: str,
    from_day: date = date(2024, 2, 26),
    to_day: date = date(2024, 3, 3),
    database: str | None = None,
) -> DataFrame:
    """Partition the access log by day, then aggregate a date range using partition pruning."""
    table = (
        f"{database or catalog.create_scratch_database(spark, 'accesses')}.access_log"
    )
    accesses = read_table(spark, data_dir, "table_accesses")
    catalog.create_table(
        accesses.withColumn("log_day", day_of("logged_at")), table, ["log_day"]
    )
    accesses_in_range = spark.table(table).filter(
        F.col("log_day").between(from_day, to_day)
    )
    return accesses_in_range.groupBy("log_day", "engine_id").agg(*volume_aggregates())


WEEKLY_ENGINE_VOLUME_SQL = """
SELECT logged_at::DATE AS log_day, engine_id, count(*) AS accesses,
       sum(n_bytes)::BIGINT AS total_bytes
FROM table_accesses WHERE log_day BETWEEN '2024-02-26' AND '2024-03-03' GROUP BY 1, 2
"""


def request_partitions(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Append answered and then unanswered requests to a table partitioned by day and mode."""
    table = (
        f"{database or catalog.create_scratch_database(spark, 'requests')}.request_log"
    )
    partition_by = ["request_day", "command_mode"]
    requests = read_table(spark, data_dir, "instructions")
    requests = requests.withColumn("request_day", day_of("received_at"))
    is_unanswered = F.col("job_key").isNull()

    catalog.declare_table(spark, table, requests.schema, partition_by)
    catalog.insert(requests.filter(~is_unanswered), table)
    catalog.insert(requests.filter(is_unanswered), table)
    request_log = spark.table(table)
    return request_log.groupBy(partition_by).agg(
        F.count("*").alias("requests"),
        F.count_if(is_unanswered).alias("unanswered"),
        F.min("request_id").alias("first_request_id"),
    )


REQUEST_PARTITIONS_SQL = """
SELECT received_at::DATE AS request_day, nullif(command_mode, '') AS command_mode,
       count(*) AS requests, count(*) - count(job_key) AS unanswered,
       min(request_id) AS first_request_id
FROM instructions GROUP BY 1, 2
"""


def restated_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LOAD_CUTOFF,
    database: str | None = None,
) -> DataFrame:
    """Load accesses logged before ``cutoff``, then overwrite the day partitions with new rows."""
    table = f"{database or catalog.create_scratch_database(spark, 'accesses')}.accesses_by_day"
    accesses = read_table(spark, data_dir, "table_accesses")
    accesses = accesses.withColumn("access_day", day_of("accessed_at"))
    initial_load, new_accesses = split_at_cutoff(accesses, cutoff)

    catalog.create_table(
        initial_load.withColumn("load_no", F.lit(1)), table, ["access_day"]
    )
    catalog.restate(
        accesses.withColumn("load_no", F.lit(2)), table, affected=new_accesses
    )
    return spark.table(table).groupBy("access_day", "load_no").agg(*volume_aggregates())


RESTATED_DAYS_SQL = """
SELECT accessed_at::DATE AS access_day, if(max(logged_at) >= '2024-03-01', 2, 1) AS load_no,
       count(*) AS accesses, sum(n_bytes)::BIGINT AS total_bytes
FROM table_accesses GROUP BY 1
"""


def audited_access_loads(
    spark: SparkSession,
    data_dir: str,
    max_invalid_ratio: float = 0.03,
    database: str | None = None,
) -> DataFrame:
    """Validate the timestamps and foreign keys of daily access loads; publish those that pass."""
    database = database or catalog.create_scratch_database(spark, "audited")
    target_tables = {
        status: f"{database}.{status}_accesses"
        for status in ("published", "quarantined")
    }
    rules = [
        ForbiddenConditionRule("no_time", F.col("accessed_at").isNull()),
        ForeignKeyRule(
            "unknown_engine", "engine_id", read_table(spark, data_dir, "engines")
        ),
        ForeignKeyRule(
            "unknown_table", "table_id", read_table(spark, data_dir, "catalog_tables")
        ),
        ForeignKeyRule(
            "unknown_job", "job_key", read_table(spark, data_dir, "job_records")
        ),
    ]
    accesses = read_table(spark, data_dir, "table_accesses").withColumn(
        "log_day", day_of("logged_at")
    )
    report = validate_and_publish_loads(
        accesses.distinct(),
        "log_day",
        rules,
        max_invalid_ratio,
        *target_tables.values(),
        sample_from=accesses,
    )
    for status, table in target_tables.items():
        row_counts = (
            spark.table(table)
            .groupBy("log_day")
            .agg(F.count("*").alias(f"{status}_rows"))
        )
        report = report.join(row_counts, "log_day", "left").fillna(
            {f"{status}_rows": 0}
        )
    return report.withColumnRenamed("n_rows", "accesses")


AUDITED_ACCESS_LOADS_SQL = """
WITH checked AS (
    SELECT logged_at::DATE AS log_day, accessed_at IS NULL AS untimed,
           engine_id NOT IN (SELECT engine_id FROM engines) AS odd_engine,
           coalesce(table_id NOT IN (SELECT table_id FROM catalog_tables), false) AS odd_table,
           coalesce(job_key NOT IN (SELECT job_key FROM job_records), false) AS odd_job
    FROM (SELECT DISTINCT * FROM table_accesses))
SELECT log_day, count(*) AS accesses, count(*) FILTER (untimed) AS no_time,
       count(*) FILTER (odd_engine) AS unknown_engine, count(*) FILTER (odd_table) AS unknown_table,
       count(*) FILTER (odd_job) AS unknown_job,
       count(*) FILTER (untimed OR odd_engine OR odd_table OR odd_job) AS bad_rows,
       100 * bad_rows <= 3 * accesses AS passed,
       if(passed, accesses - bad_rows, 0) AS published_rows,
       accesses - published_rows AS quarantined_rows
FROM checked GROUP BY log_day
"""


def job_log_files(
    spark: SparkSession, data_dir: str, n_files: int = 16, output: str | None = None
) -> DataFrame:
    """Rewrite the job log as a fixed number of files and report which file contains each job."""
    output = output or make_scratch_path(spark, "job_log")
    records = read_table(spark, data_dir, "job_records")
    layout.write_by_key(records, output, ["job_key"], n_files)
    job_log = layout.read_with_file_names(spark, output, records.schema)
    file_names = F.collect_set("file_name")
    return job_log.groupBy("job_key").agg(
        F.count("*").alias("records"),
        F.size(file_names).cast("bigint").alias("files"),
        F.array_min(file_names).alias("file_name"),
    )


def sorted_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the access log sorted by account and descending size, then read it with row numbers."""
    output = output or make_scratch_path(spark, "sorted_accesses")
    accesses = read_table(spark, data_dir, "table_accesses")
    sort_order = [
        F.asc_nulls_first("account_id"),
        F.desc_nulls_last("n_bytes"),
        F.asc("access_id"),
    ]
    layout.write_sorted(accesses, output, sort_order)
    sorted_accesses = layout.read_with_row_numbers(spark, output, accesses.schema)
    return sorted_accesses.select("row_no", "account_id", "n_bytes", "access_id")


SORTED_ACCESS_LOG_SQL = """
SELECT row_number() OVER (ORDER BY account_id NULLS FIRST, n_bytes DESC NULLS LAST, access_id)
           AS row_no,
       account_id, n_bytes, access_id
FROM table_accesses
"""

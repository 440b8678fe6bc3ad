"""Reports run as user submissions: SQL statements, scripts and programs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import split_lines
from sluiceway.operators.skew import HotKeys
from sluiceway.plans.results import JobFailed, ResultStore
from sluiceway.plans.statements import Statement, parse_variables, run_script, run_sql
from sluiceway.session import cut_lineage, move_to, make_scratch_path
from sluiceway.sources.tables import read_table, read_tables

DAILY_VOLUME_STATEMENT = """
WITH per_table AS (
    SELECT table_id, access_day, count(*) AS accesses, sum(n_bytes) AS total_bytes
    FROM (SELECT DISTINCT access_id, table_id, date(accessed_at) AS access_day, n_bytes
          FROM table_accesses
          WHERE access_kind = :kind AND date(accessed_at) BETWEEN :from_day AND :to_day)
    GROUP BY table_id, access_day)
SELECT db_name, access_day, sum(accesses) AS accesses, sum(total_bytes) AS total_bytes,
       :title AS title
FROM per_table JOIN catalog_tables USING (table_id)
GROUP BY db_name, access_day
"""


def daily_database_volume(
    spark: SparkSession,
    data_dir: str,
    kind: str = "write",
    from_day: date = date(2024, 2, 10),
    to_day: date = date(2024, 3, 20),
    title: str = """it's "ours"; -- all""",
    output: str | None = None,
) -> DataFrame:
    """Submit a SQL report of accesses per database and day, then fetch its stored result."""
    tables = read_tables(spark, data_dir, "table_accesses", "catalog_tables")
    store = ResultStore(spark, output or make_scratch_path(spark, "results"), tables)
    variables = {"kind": kind, "from_day": from_day, "to_day": to_day, "title": title}
    job = store.submit_sql(DAILY_VOLUME_STATEMENT, variables)
    result = store.fetch(job.job_key, ordered=False)
    return result.withColumn("stored_rows", F.lit(job.result_rows).cast("bigint"))


DAILY_DATABASE_VOLUME_SQL = """
SELECT db_name, accessed_at::DATE AS access_day, count(*) AS accesses,
       sum(n_bytes)::BIGINT AS total_bytes, 'it''s "ours"; -- all' AS title,
       count(*) OVER () AS stored_rows
FROM (SELECT DISTINCT * FROM table_accesses) JOIN catalog_tables USING (table_id)
WHERE access_kind = 'write' AND accessed_at::DATE BETWEEN '2024-02-10' AND '2024-03-20'
GROUP BY 1, 2
"""

CREATE_ACCESS_TABLE_STATEMENT = """
CREATE TABLE IDENTIFIER(:table) USING parquet PARTITIONED BY (access_kind, access_day) AS
SELECT * EXCEPT (access_kind), 0 AS load_no, access_kind, date(accessed_at) AS access_day
FROM table_accesses WHERE false
"""
LOAD_ACCESSES_STATEMENT = """
INSERT INTO IDENTIFIER(:table) PARTITION (access_kind, access_day)
SELECT /*+ REBALANCE(access_kind, access_day) */
       * EXCEPT (access_kind), 1 AS load_no, access_kind, date(accessed_at) AS access_day
FROM table_accesses
"""
RESTATE_ACCESSES_STATEMENT = """
INSERT OVERWRITE IDENTIFIER(:table) PARTITION (access_kind = :kind, access_day)
SELECT /*+ REBALANCE(access_day) */
       * EXCEPT (access_kind), 2 AS load_no, date(accessed_at) AS access_day
FROM (SELECT DISTINCT * FROM table_accesses
      WHERE access_kind = :kind AND date(accessed_at) BETWEEN :from_day AND :to_day AND n_bytes > 0)
"""


def load_and_restate_accesses(
    store: ResultStore, table: str, kind: str, from_day: date, to_day: date
) -> None:
    """Submit SQL that loads the access log into a new table partitioned by kind and day.

    The partitions for ``kind`` in the date range are then overwritten with deduplicated rows
    where ``n_bytes > 0``. ``table_accesses`` must be registered in ``store``. Raises ``JobFailed``
    if a statement fails.
    """
    script = [
        Statement("create", CREATE_ACCESS_TABLE_STATEMENT),
        Statement("load", LOAD_ACCESSES_STATEMENT),
        Statement("restate", RESTATE_ACCESSES_STATEMENT),
    ]
    variables = {"table": table, "kind": kind, "from_day": from_day, "to_day": to_day}
    job = store.submit_script(script, variables)
    if not job.success:
        raise JobFailed(job.result_data)


TEAM_SHARE_SCRIPT = [
    Statement(
        "finished",
        """SELECT DISTINCT record_id, user_name, take_time
           FROM job_records WHERE job_status = :status""",
    ),
    Statement(
        "by_team",
        """SELECT team, sum(jobs) AS jobs, sum(seconds) AS total_seconds
           FROM (SELECT user_name, count(*) AS jobs, sum(take_time) AS seconds
                 FROM finished GROUP BY user_name)
           JOIN accounts USING (user_name)
           GROUP BY team""",
    ),
    Statement(
        "result",
        "SELECT *, jobs / (SELECT count(*) FROM finished) AS job_share FROM by_team",
    ),
]


def team_job_shares(
    spark: SparkSession, data_dir: str, status: str = "FINISH"
) -> DataFrame:
    """Run a three-statement script that computes each team's share of jobs with ``status``."""
    tables = read_tables(spark, data_dir, "job_records", "accounts")
    return move_to(
        run_script(spark, TEAM_SHARE_SCRIPT, {"status": status}, tables), spark
    )


TEAM_JOB_SHARES_SQL = """
WITH finished AS (SELECT DISTINCT * FROM job_records WHERE job_status = 'FINISH')
SELECT team, count(*) AS jobs, sum(take_time)::BIGINT AS total_seconds,
       count(*) / (SELECT count(*) FROM finished) AS job_share
FROM finished JOIN accounts USING (user_name) GROUP BY team
"""

HOURLY_LOAD_PROGRAM = """
load = (
    spark.table("instructions")
    .groupBy(F.hour("received_at").alias("hour"))
    .agg(F.count("*"), F.count_if(F.col("command_mode") == variables["mode"]))
)
for hour, requests, in_mode in sorted(load.collect()):
    print(f"{hour:02d}:00 {requests} requests, {in_mode} as {variables['mode']}")
"""


def hourly_load_printout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Submit a program that prints request counts by hour of day, and fetch its output."""
    tables = read_tables(spark, data_dir, "instructions")
    store = ResultStore(spark, output or make_scratch_path(spark, "results"), tables)
    job = store.submit_code(HOURLY_LOAD_PROGRAM, {"mode": "code"})
    lines = store.fetch(job.job_key).select(
        F.posexplode(split_lines(F.col("result_data")))
    )
    return lines.select(
        F.lit(job.job_status).alias("job_status"),
        F.lit(job.result_type).alias("result_type"),
        (F.col("pos") + 1).alias("line_no"),
        F.col("col").alias("line"),
    )


HOURLY_LOAD_PRINTOUT_SQL = """
SELECT 'FINISH' AS job_status, 'pre' AS result_type,
       (row_number() OVER (ORDER BY hour(received_at)))::INT AS line_no,
       printf('%02d:00 %d requests, %d as code', hour(received_at), count(*),
              count(*) FILTER (command_mode = 'code')) AS line
FROM instructions GROUP BY hour(received_at)
"""

# Compare against the mean in integer arithmetic, so a size of exactly 3x the mean is excluded.
# any_value keeps the catalog lookup after the aggregation, so it runs per table instead of per row.
OVERSIZED_ACCESSES_STATEMENT = """
WITH totals AS (
    SELECT table_id, table_piece, sum(count(*)) OVER whole AS n,
           sum(sum(n_bytes::decimal(20))) OVER whole AS total
    FROM accesses GROUP BY table_id, table_piece
    HAVING any_value(table_id) IN (SELECT table_id FROM catalog_tables)
    WINDOW whole AS (PARTITION BY table_id))
SELECT access_id, table_id, n_bytes, double(total) / n AS table_mean
FROM accesses a JOIN totals USING (table_id, table_piece)
WHERE n_bytes::decimal(20) * n > :factor * total
  AND NOT EXISTS (SELECT 1 FROM failed_jobs f
                  WHERE f.job_key = a.job_key AND f.job_piece = a.job_piece)
"""


def oversized_accesses(
    spark: SparkSession, data_dir: str, factor: int = 3
) -> DataFrame:
    """Return accesses larger than ``factor`` times their table's mean access size.

    Only tables in the catalog and jobs that never failed are included. The query joins on salted
    keys to spread a hot table or job across tasks.
    """
    log = (
        read_table(spark, data_dir, "table_accesses")
        .select("access_id", "table_id", "job_key", "n_bytes")
        .filter(F.col("table_id").isNotNull() & F.col("n_bytes").isNotNull())
    )
    hot_tables = HotKeys.find(log, ["table_id"])
    hot_jobs = HotKeys.find(log, ["job_key"])
    failed = read_table(spark, data_dir, "job_records").filter(
        F.col("job_status") == "ERROR"
    )
    salted = hot_jobs.scatter(
        hot_tables.scatter(log.distinct(), "table_piece"), "job_piece"
    )
    tables = {
        "accesses": cut_lineage(salted),
        "failed_jobs": hot_jobs.replicate(
            failed.select("job_key").distinct(), "job_piece"
        ),
        "catalog_tables": read_table(spark, data_dir, "catalog_tables"),
    }
    return move_to(
        run_sql(spark, OVERSIZED_ACCESSES_STATEMENT, {"factor": factor}, tables), spark
    )


OVERSIZED_ACCESSES_SQL = """
SELECT access_id, table_id, n_bytes, table_mean
FROM (SELECT *, avg(n_bytes) OVER (PARTITION BY table_id) AS table_mean
      FROM (SELECT DISTINCT * FROM table_accesses)) a
WHERE n_bytes > 3 * table_mean AND table_id IN (SELECT table_id FROM catalog_tables)
  AND NOT EXISTS (SELECT 1 FROM job_records r WHERE r.job_key = a.job_key AND job_status = 'ERROR')
"""

SETTING_USAGE_STATEMENT = """
SELECT setting_value, count(*) AS times_set, count(DISTINCT job_key) AS jobs
FROM IDENTIFIER(:source) WHERE setting_key = :setting GROUP BY setting_value
"""
QUEUE_VARIABLES = """[
    {"name": "source", "value": "job_settings"}, {"name": "setting", "value": "run.queue"}
]"""


def setting_usage(
    spark: SparkSession, data_dir: str, variables_json: str = QUEUE_VARIABLES
) -> DataFrame:
    """Count how often each value of a setting is used. Variables use the request JSON format."""
    tables = read_tables(spark, data_dir, "job_settings")
    result = run_sql(
        spark, SETTING_USAGE_STATEMENT, parse_variables(variables_json), tables
    )
    return move_to(result, spark)


SETTING_USAGE_SQL = """
SELECT setting_value, count(*) AS times_set, count(DISTINCT job_key) AS jobs
FROM job_settings WHERE setting_key = 'run.queue' GROUP BY 1
"""


def stored_result_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return each user's result directory count and earliest result timestamp."""
    records = read_table(spark, data_dir, "job_records").filter(
        F.col("result_path") != ""
    )
    inventory = records.groupBy("user_name").agg(
        F.count_distinct("result_path").alias("results"),
        F.min("emitted_at").alias("oldest_at"),
    )
    store = ResultStore(spark, output or make_scratch_path(spark, "results"))
    job = store.submit_frame(inventory, "stored results per user")
    return store.fetch(job.job_key, ordered=False)


STORED_RESULT_INVENTORY_SQL = """
SELECT user_name, count(DISTINCT result_path) AS results, min(emitted_at) AS oldest_at
FROM job_records WHERE result_path <> '' GROUP BY 1
"""

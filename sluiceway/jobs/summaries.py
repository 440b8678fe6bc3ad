"""Totals, pivot tables, statistics and approximate aggregates over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import finite_or_null
from sluiceway.functions.text import empty_to_null, error_headline
from sluiceway.functions.times import day_of
from sluiceway.jobs.gateway import is_terminal_status
from sluiceway.operators.aggregates import compute_exact_percentiles, profile_columns
from sluiceway.operators.sizing import get_fine_partition_count
from sluiceway.operators.sketches import estimate_distinct, estimate_quantiles
from sluiceway.operators.skew import HotKeys
from sluiceway.session import cut_lineage
from sluiceway.sources import catalog
from sluiceway.sources.tables import read_table


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and active engines per day, zero-filling gaps in the log's date range."""
    requests = read_table(spark, data_dir, "instructions")
    daily_counts = requests.groupBy(day_of("received_at").alias("request_day")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("engine_info").alias("active_engines"),
    )
    day = day_of("received_at")
    date_spine = requests.agg(F.sequence(F.min(day), F.max(day)).alias("days")).select(
        F.posexplode("days").alias("index", "request_day")
    )
    numbered_days = date_spine.select(
        "request_day", (F.col("index") + 1).alias("day_no")
    )
    return numbered_days.join(daily_counts, "request_day", "left").fillna(0)


DAILY_REQUESTS_SQL = """
SELECT request_day, (row_number() OVER (ORDER BY request_day))::INT AS day_no,
       count(request_id) AS requests, count(DISTINCT engine_info) AS active_engines
FROM (SELECT unnest(generate_series(min(received_at::DATE), max(received_at::DATE),
                                    INTERVAL 1 DAY))::DATE AS request_day FROM instructions)
LEFT JOIN instructions ON received_at::DATE = request_day
GROUP BY request_day
"""


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes and charges per account over deduplicated accesses."""
    accesses = read_table(spark, data_dir, "table_accesses")
    deduplicated = accesses.select(
        "access_id", "account_id", "n_bytes", "charge"
    ).distinct()
    return deduplicated.groupBy("account_id").agg(
        F.sum("n_bytes").alias("total_bytes"), F.sum("charge").alias("total_charge")
    )


ACCOUNT_TOTALS_SQL = """
SELECT account_id, sum(n_bytes)::BIGINT AS total_bytes, sum(charge)::DECIMAL(22,4) AS total_charge
FROM (SELECT DISTINCT * FROM table_accesses) GROUP BY 1
"""


def user_job_totals(spark: SparkSession, data_dir: str, min_jobs: int = 3) -> DataFrame:
    """Summarize ended jobs, failures and durations per user and mode.

    Groups with fewer than ``min_jobs`` jobs are excluded.
    """
    return (
        read_table(spark, data_dir, "job_records")
        .filter(is_terminal_status())
        .select("record_id", "user_name", "command_mode", "success", "take_time")
        .distinct()
        .groupBy("user_name", "command_mode")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(~F.col("success")).alias("failures"),
            F.sum("take_time").alias("total_seconds"),
            F.avg("take_time").alias("mean_seconds"),
            F.min("take_time").alias("min_seconds"),
            F.max("take_time").alias("max_seconds"),
        )
        .filter(F.col("jobs") >= min_jobs)
    )


USER_JOB_TOTALS_SQL = """
SELECT user_name, command_mode, count(*) AS jobs, count(*) FILTER (NOT success) AS failures,
       sum(take_time)::BIGINT AS total_seconds, avg(take_time) AS mean_seconds,
       min(take_time) AS min_seconds, max(take_time) AS max_seconds
FROM (SELECT DISTINCT * FROM job_records WHERE job_status IN ('FINISH', 'ERROR'))
GROUP BY 1, 2 HAVING jobs >= 3
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of accounts, tables and jobs per day and access kind."""
    accesses = read_table(spark, data_dir, "table_accesses")
    return accesses.groupBy(
        day_of("accessed_at").alias("access_day"), "access_kind"
    ).agg(
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct("table_id").alias("n_tables"),
        F.count_distinct("job_key").alias("n_jobs"),
        F.count_distinct("account_id", "table_id").alias("n_pairs"),
        F.sum_distinct("n_bytes").alias("distinct_size_sum"),
    )


DAILY_ACTIVITY_SQL = """
SELECT accessed_at::DATE AS access_day, access_kind, count(DISTINCT account_id) AS n_accounts,
       count(DISTINCT table_id) AS n_tables, count(DISTINCT job_key) AS n_jobs,
       count(DISTINCT account_id || '/' || table_id) AS n_pairs,
       sum(DISTINCT n_bytes)::BIGINT AS distinct_size_sum
FROM table_accesses GROUP BY 1, 2
"""


def request_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by engine and mode, with subtotals for each and a grand total."""
    keys = ["engine_info", "command_mode"]
    requests = read_table(spark, data_dir, "instructions")
    # Pre-aggregate, because a cube replicates its input once per grouping set.
    base_counts = requests.groupBy(keys).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("job_key").isNull()).alias("unanswered"),
    )
    totals = base_counts.cube(keys).agg(
        F.grouping_id().cast("int").alias("level_id"),
        F.sum("requests").alias("requests"),
        F.sum("unanswered").alias("unanswered"),
    )
    return totals.select("level_id", *keys, "requests", "unanswered")


REQUEST_SUBTOTALS_SQL = """
SELECT grouping(engine_info, command_mode)::INT AS level_id, engine_info, command_mode,
       count(*) AS requests, count(*) - count(job_key) AS unanswered
FROM instructions GROUP BY CUBE (engine_info, command_mode) HAVING requests > 0
"""


def user_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's record counts and total seconds by job status."""
    statuses = ["RUNNING", "FINISH", "ERROR"]
    pivoted = (
        read_table(spark, data_dir, "job_records")
        .select("record_id", "user_name", "job_status", "take_time")
        .distinct()
        .groupBy("user_name")
        .pivot("job_status", statuses)
        .agg(F.count("record_id").alias("records"), F.sum("take_time").alias("seconds"))
    )
    return pivoted.select(
        "user_name",
        *[F.zeroifnull(f"{s}_records").alias(f"{s.lower()}_records") for s in statuses],
        *[
            F.col(f"{s}_seconds").alias(f"{s.lower()}_seconds")
            for s in ("FINISH", "ERROR")
        ],
    )


USER_STATUS_TABLE_SQL = """
SELECT user_name, count(*) FILTER (job_status = 'RUNNING') AS running_records,
       count(*) FILTER (job_status = 'FINISH') AS finish_records,
       count(*) FILTER (job_status = 'ERROR') AS error_records,
       (sum(take_time) FILTER (job_status = 'FINISH'))::BIGINT AS finish_seconds,
       (sum(take_time) FILTER (job_status = 'ERROR'))::BIGINT AS error_seconds
FROM (SELECT DISTINCT * FROM job_records) GROUP BY 1
"""


def engine_cpu_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-engine CPU time moments, exact percentiles and correlation with data size."""
    cpu, size = F.col("cpu_seconds"), F.col("n_bytes")
    log = (
        read_table(spark, data_dir, "table_accesses")
        .filter(finite_or_null(cpu).isNotNull() & size.isNotNull())
        .select("access_id", "engine_id", cpu, size)
    )
    deduplicated = log.distinct()
    # Floating-point error can give a constant column a tiny variance, so compare min and max.
    cpu_varies = F.min(cpu) < F.max(cpu)
    size_varies = F.min(size) < F.max(size)
    correlation = F.try_divide(F.covar_samp(cpu, size), F.stddev(cpu) * F.stddev(size))
    moments = deduplicated.groupBy("engine_id").agg(
        F.count("*").alias("n"),
        F.avg(cpu).alias("cpu_mean"),
        F.variance(cpu).alias("cpu_variance"),
        F.stddev(cpu).alias("cpu_stddev"),
        F.when(cpu_varies, F.skewness(cpu)).alias("cpu_skewness"),
        F.when(cpu_varies, F.kurtosis(cpu)).alias("cpu_kurtosis"),
        F.covar_samp(cpu, size).alias("size_covariance"),
        F.when(cpu_varies & size_varies, correlation).alias("size_correlation"),
    )
    probabilities = {"cpu_median": 0.5, "cpu_p95": 0.95}
    percentiles = compute_exact_percentiles(
        deduplicated, ["engine_id"], "cpu_seconds", probabilities, sample_from=log
    )
    size_cols = ["size_covariance", "size_correlation"]
    cpu_cols = [name for name in moments.columns if name not in size_cols]
    return moments.join(percentiles, "engine_id").select(
        *cpu_cols, *probabilities, *size_cols
    )


ENGINE_CPU_STATISTICS_SQL = """
WITH measured AS (
    SELECT engine_id, cpu_seconds AS c, n_bytes AS b, c - avg(c) OVER (PARTITION BY engine_id) AS d
    FROM (SELECT DISTINCT * FROM table_accesses) WHERE isfinite(c) AND b IS NOT NULL)
SELECT engine_id, count(*) AS n, avg(c) AS cpu_mean, var_samp(c) AS cpu_variance,
       stddev_samp(c) AS cpu_stddev,
       if(min(c) < max(c), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS cpu_skewness,
       if(min(c) < max(c), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS cpu_kurtosis,
       quantile_cont(c, 0.5) AS cpu_median, quantile_cont(c, 0.95) AS cpu_p95,
       covar_samp(c, b) AS size_covariance,
       if(min(c) < max(c) AND min(b) < max(b), corr(c, b), NULL) AS size_correlation
FROM measured GROUP BY 1
"""


def access_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the access log's metrics: missing and distinct counts, range, mean and stddev."""
    accesses = read_table(spark, data_dir, "table_accesses")
    return profile_columns(accesses, ["n_rows", "n_bytes", "cpu_seconds", "charge"])


ACCESS_LOG_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(v) AS n_missing, count(v) AS n_present,
               count(DISTINCT v) AS n_distinct, min(v)::DOUBLE AS min_value,
               max(v)::DOUBLE AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value
        FROM (SELECT if(isfinite({name}::DOUBLE), {name}, NULL) AS v FROM table_accesses)"""
    for name in ("n_rows", "n_bytes", "cpu_seconds", "charge")
)


def job_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables and partitions that each job accessed, as sorted arrays.

    Pre-aggregation barely reduces a small job's rows, so non-skewed jobs use a single shuffle.
    Only hot jobs, which would overload a single task, are pre-aggregated across tasks.
    """
    accesses = read_table(spark, data_dir, "table_accesses").filter(
        F.col("job_key").isNotNull()
    )
    is_hot = HotKeys.find(accesses, ["job_key"]).is_hot()
    non_hot_accesses = accesses.filter(~is_hot)
    hot_accesses = accesses.filter(is_hot)
    return _ordinary_footprints(non_hot_accesses).unionByName(
        _hot_footprints(hot_accesses)
    )


def _ordinary_footprints(accesses: DataFrame) -> DataFrame:
    """Deduplicate accesses and collect each job's arrays with a single shuffle on the job key."""
    projected = accesses.select("job_key", "table_id", "partition_spec", "access_id")
    deduplicated = projected.repartition(
        get_fine_partition_count(projected), "job_key"
    ).distinct()
    # A null access_id does not count as a table access, matching count_distinct for hot jobs.
    table_id = F.when(F.col("access_id").isNotNull(), F.col("table_id"))
    return deduplicated.groupBy("job_key").agg(
        F.sort_array(F.collect_list(table_id)).alias("table_ids"),
        F.sort_array(F.collect_set("partition_spec")).alias("partition_specs"),
    )


def _hot_footprints(accesses: DataFrame) -> DataFrame:
    """Collect each hot job's arrays from access counts pre-aggregated by table and partition.

    The counts are expanded into repeated ``table_ids`` entries only in the output row.
    """
    access_counts = accesses.groupBy("job_key", "table_id", "partition_spec").agg(
        F.count_distinct("access_id").cast("int").alias("times")
    )
    runs = F.collect_list(
        F.when(F.col("table_id").isNotNull(), F.struct("table_id", "times"))
    )
    expanded_runs = F.transform(
        F.sort_array(runs), lambda run: F.array_repeat(run["table_id"], run["times"])
    )
    return access_counts.groupBy("job_key").agg(
        F.flatten(expanded_runs).alias("table_ids"),
        F.sort_array(F.collect_set("partition_spec")).alias("partition_specs"),
    )


JOB_FOOTPRINTS_SQL = """
SELECT job_key, list_sort(list_filter(list(table_id), lambda t: t IS NOT NULL)) AS table_ids,
       list_sort(list_distinct(list(partition_spec))) AS partition_specs
FROM (SELECT DISTINCT * FROM table_accesses WHERE job_key IS NOT NULL) GROUP BY 1
"""


def engine_reach_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of jobs, accounts and tables, per engine and overall."""
    cols_by_alias = {
        "est_jobs": "job_key",
        "est_accounts": "account_id",
        "est_tables": "table_id",
    }
    accesses = read_table(spark, data_dir, "table_accesses")
    return estimate_distinct(accesses, "engine_id", cols_by_alias, rows_as="accesses")


def access_size_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 sizes of each engine's reads and writes."""
    quantiles = estimate_quantiles("n_bytes", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    accesses = read_table(spark, data_dir, "table_accesses").filter(
        F.col("n_bytes").isNotNull()
    )
    return accesses.groupBy("engine_id", "access_kind").agg(
        F.count("*").alias("n"), *quantiles
    )


def error_digest(
    spark: SparkSession, data_dir: str, top_n: int = 5, database: str | None = None
) -> DataFrame:
    """Write a table of each day's ``top_n`` most frequent error kinds and affected user counts."""
    table = (
        f"{database or catalog.create_scratch_database(spark, 'reports')}.error_digest"
    )
    error_kind = empty_to_null(error_headline(F.substring_index("result_data", ":", 1)))
    errors = (
        read_table(spark, data_dir, "job_records")
        .filter(F.col("result_type") == "error")
        .select(
            "record_id",
            day_of("emitted_at").alias("error_day"),
            F.coalesce(error_kind, F.lit("unknown")).alias("error_kind"),
            empty_to_null(F.col("user_name")).alias("user_name"),
        )
        .distinct()
    )
    error_counts = cut_lineage(
        errors.groupBy("error_day", "error_kind").agg(
            F.count("*").alias("errors"),
            F.count_distinct("user_name").alias("users_hit"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    # Compute only the rank over this window, so each task shuffles just its local top N rows.
    rank_window = Window.partitionBy("error_day").orderBy(
        F.desc("errors"), "error_kind"
    )
    rank = F.row_number().over(rank_window)
    top_errors = error_counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    daily_totals = error_counts.groupBy("error_day").agg(
        F.sum("errors").alias("day_errors")
    )
    digest = top_errors.join(daily_totals, "error_day").select(
        "error_day",
        "error_kind",
        "place",
        "errors",
        "users_hit",
        "first_record_id",
        (F.col("errors") / F.col("day_errors")).alias("day_share"),
    )
    return catalog.create_or_overwrite_partitions(digest, table, ["error_day"])


ERROR_DIGEST_SQL = r"""
WITH kinds AS (
    SELECT emitted_at::DATE AS error_day,
           coalesce(nullif(regexp_replace(regexp_extract(result_data, '^[^\n:]*'),
                           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''), 'unknown') AS error_kind,
           count(*) AS errors, count(DISTINCT nullif(user_name, '')) AS users_hit,
           min(record_id) AS first_record_id
    FROM (SELECT DISTINCT * FROM job_records WHERE result_type = 'error') GROUP BY 1, 2)
SELECT error_day, error_kind,
       (row_number() OVER (PARTITION BY error_day ORDER BY errors DESC, error_kind))::INT AS place,
       errors, users_hit, first_record_id,
       errors / sum(errors) OVER (PARTITION BY error_day) AS day_share
FROM kinds QUALIFY place <= 5
"""

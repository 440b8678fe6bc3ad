"""Projection, filtering, cleaning, deduplication and sampling of log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import finite_or_null, parse_boolean, parse_int
from sluiceway.functions.times import day_of, micros_between
from sluiceway.jobs.gateway import (
    DEFAULT_WORKERS,
    engine_from_job_key,
    is_terminal_status,
)
from sluiceway.operators.aggregates import get_top_k_distinct
from sluiceway.operators.sampling import assign_split, stratified_sample
from sluiceway.sources.tables import read_table

HEAVY_KEYWORD = r"(?i)(?<!\w)(?:join|overwrite)(?!\w)"
SAMPLE_FRACTIONS = {"ERROR": 0.5, "FINISH": 0.1}
DEFAULT_SAMPLE_FRACTION = 0.02
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)


def job_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engine, status, duration and logging delay of each job record."""
    return read_table(spark, data_dir, "job_records").select(
        "record_id",
        engine_from_job_key().alias("engine_info"),
        F.col("job_status").alias("status"),
        (F.col("take_time") / 60).alias("minutes"),
        micros_between(F.col("emitted_at"), F.col("logged_at")).alias(
            "log_delay_micros"
        ),
    )


JOB_SUMMARIES_SQL = """
SELECT record_id,
       if(contains(job_key, '_'), regexp_replace(job_key, '_[^_]*$', ''), NULL) AS engine_info,
       job_status AS status, take_time / 60 AS minutes,
       epoch_us(logged_at) - epoch_us(emitted_at) AS log_delay_micros
FROM job_records
"""


def heavy_user_jobs(
    spark: SparkSession, data_dir: str, min_seconds: int = 60, max_seconds: int = 7200
) -> DataFrame:
    """Return long-running jobs whose instruction is null or contains JOIN or OVERWRITE.

    Only jobs with a terminal status are included. Service accounts are excluded.
    """
    instruction = F.col("instruction")
    return (
        read_table(spark, data_dir, "job_records")
        .filter(
            is_terminal_status() & F.col("take_time").between(min_seconds, max_seconds)
        )
        .filter(~F.col("user_name").startswith("svc_"))
        .filter(instruction.isNull() | instruction.rlike(HEAVY_KEYWORD))
        .select("record_id", "user_name", "job_status", "take_time")
    )


HEAVY_USER_JOBS_SQL = r"""
SELECT record_id, user_name, job_status, take_time FROM job_records
WHERE job_status IN ('FINISH', 'ERROR') AND take_time BETWEEN 60 AND 7200
  AND NOT starts_with(user_name, 'svc_')
  AND coalesce(regexp_matches(instruction, '(?i)\b(join|overwrite)\b'), true)
"""


def typed_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse setting values as integers or booleans and assign each a category.

    Integers are categorised relative to the default worker count.
    """
    trimmed_value = F.trim("setting_value")
    int_value = F.col("as_int")
    band = (
        F.when(trimmed_value.isNull() | (trimmed_value == ""), "missing")
        .when(F.col("as_flag").isNotNull(), "flag")
        .when(int_value.isNull(), "text")
        .when(int_value < DEFAULT_WORKERS, "low")
        .when(int_value == DEFAULT_WORKERS, "usual")
        .otherwise("high")
    )
    return (
        read_table(spark, data_dir, "job_settings")
        .withColumns(
            {
                "as_int": parse_int(trimmed_value),
                "as_flag": parse_boolean(trimmed_value),
            }
        )
        .select("setting_id", "as_int", "as_flag", band.alias("band"))
    )


TYPED_SETTINGS_SQL = r"""
SELECT setting_id, if(regexp_full_match(v, '[+-]?\d+'), try_cast(v AS INT), NULL) AS as_int,
       CASE lower(v) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_flag,
       CASE WHEN coalesce(v, '') = '' THEN 'missing' WHEN as_flag IS NOT NULL THEN 'flag'
            WHEN as_int IS NULL THEN 'text' WHEN as_int < 6 THEN 'low'
            WHEN as_int = 6 THEN 'usual' ELSE 'high' END AS band
FROM (SELECT setting_id, trim(setting_value, ' ') AS v FROM job_settings)
"""


def cleaned_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop accesses missing a timestamp or most metrics, then fill nulls that have a default."""
    defaults = {"n_bytes": 0, "cpu_seconds": 0.0, "partition_spec": "none"}
    filled_count = sum(F.col(name).isNull().cast("int") for name in defaults)
    unknown_as_null = {
        "n_rows": F.nullif("n_rows", F.lit(-1)),
        "cpu_seconds": finite_or_null(F.col("cpu_seconds")),
    }
    return (
        read_table(spark, data_dir, "table_accesses")
        .withColumns(unknown_as_null)
        .filter(F.col("accessed_at").isNotNull())
        .dropna(thresh=2, subset=["n_rows", "n_bytes", "cpu_seconds"])
        .select("access_id", "n_rows", *defaults, filled_count.alias("filled"))
        .fillna(defaults)
    )


CLEANED_ACCESSES_SQL = """
SELECT access_id, r AS n_rows, coalesce(b, 0) AS n_bytes, coalesce(c, 0) AS cpu_seconds,
       coalesce(p, 'none') AS partition_spec,
       (b IS NULL)::INT + (c IS NULL)::INT + (p IS NULL)::INT AS filled
FROM (SELECT access_id, nullif(n_rows, -1) AS r, n_bytes AS b,
             if(isfinite(cpu_seconds), cpu_seconds, NULL) AS c, partition_spec AS p
      FROM table_accesses WHERE accessed_at IS NOT NULL)
WHERE (r IS NULL)::INT + (b IS NULL)::INT + (c IS NULL)::INT < 2
"""


def unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests per client and day, keeping the one with the lowest ID."""
    request_day = day_of("received_at").alias("request_day")
    requests = read_table(spark, data_dir, "instructions")
    return requests.groupBy(
        request_day, "auth_token", "instruction", "variables_json"
    ).agg(
        F.count("*").alias("copies"),
        F.min("request_id").alias("request_id"),
        F.min_by("received_at", "request_id").alias("received_at"),
    )


UNIQUE_REQUESTS_SQL = """
SELECT received_at::DATE AS request_day, auth_token, instruction, variables_json,
       count(*) AS copies, min(request_id) AS request_id,
       arg_min(received_at, request_id) AS received_at
FROM instructions GROUP BY 1, 2, 3, 4
"""


def largest_accesses(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` reads and writes by size in bytes."""
    access_log = read_table(spark, data_dir, "table_accesses")
    accesses = access_log.select("access_id", "table_id", "access_kind", "n_bytes")
    return get_top_k_distinct(accesses, "access_id", "n_bytes", k)


LARGEST_ACCESSES_SQL = """
SELECT (row_number() OVER (ORDER BY n_bytes DESC, access_id))::INT AS place,
       access_id, table_id, access_kind, n_bytes
FROM (SELECT DISTINCT * FROM table_accesses WHERE n_bytes IS NOT NULL) QUALIFY place <= 100
"""


def failure_rich_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Return a deterministic stratified sample of job records that oversamples failures."""
    job_log = read_table(spark, data_dir, "job_records")
    records = job_log.select("record_id", "job_status", "take_time")
    # Duplicates are kept or dropped together, so deduplicate after sampling, on far fewer rows.
    return stratified_sample(
        records,
        "record_id",
        "job_status",
        SAMPLE_FRACTIONS,
        DEFAULT_SAMPLE_FRACTION,
        seed,
    ).distinct()


def request_split(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Assign each request to one of three disjoint, reproducible random splits."""
    split_no = assign_split("request_id", SPLIT_WEIGHTS, seed).alias("split_no")
    return read_table(spark, data_dir, "instructions").select("request_id", split_no)

"""Queries for gateway operators and clients: resources, variables, autocomplete and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import parse_int
from sluiceway.functions.units import parse_bytes, parse_list, parse_micros
from sluiceway.jobs.gateway import (
    DEFAULT_WORKERS,
    PROGRESS_TOPIC,
    VARIABLES_SQL,
    with_variables,
)
from sluiceway.operators.aggregates import get_latest_per_key
from sluiceway.operators.sizing import repartition_if_small
from sluiceway.operators.templates import resolve_references
from sluiceway.plans.statements import parse_variables
from sluiceway.sources.tables import read_table
from sluiceway.sources.topics import decode_and_validate

PLACEHOLDER = r"\$\{(\w+)\}"
SITE_VARIABLES = '[{"name": "env:ZONE", "value": "north"}]'
PROGRESS_REPORT_SCHEMA = """
    streamJobName string NOT NULL, eventMillis bigint NOT NULL, engineInfo string, batchId bigint,
    inputRows bigint"""


def job_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest requested worker count, memory, timeout and output targets."""

    def get_latest_setting(key: str) -> Column:
        return F.max_by(
            "setting_value", F.when(F.col("setting_key") == key, F.col("setting_id"))
        )

    workers = F.coalesce(
        parse_int(F.trim(get_latest_setting("run.parallelism"))), F.lit(DEFAULT_WORKERS)
    )
    settings = read_table(spark, data_dir, "job_settings")
    return settings.groupBy("job_key").agg(
        workers.alias("workers"),
        parse_bytes(get_latest_setting("run.memory")).alias("memory_bytes"),
        parse_micros(get_latest_setting("run.timeout")).alias("timeout_micros"),
        parse_list(get_latest_setting("out.targets")).alias("targets"),
    )


JOB_RESOURCES_SQL = r"""
WITH latest AS (
    SELECT job_key, setting_key AS k, setting_value AS v,
           regexp_extract(lower(v), '^[\x00-\x20]*(-?\d+)([a-z]*)[\x00-\x20]*$', ['n', 'unit']) AS a
    FROM job_settings QUALIFY setting_id = max(setting_id) OVER (PARTITION BY job_key, k)),
typed AS (
    SELECT job_key, k, try_cast(a.n AS BIGINT) AS amount,
        if(regexp_full_match(v, ' *[+-]?\d+ *'), try_cast(v AS INT), NULL) AS number,
        try(amount * CASE WHEN a.unit IN ('', 'b') THEN 1
            WHEN a.unit SIMILAR TO '[kmgtp]b?' THEN (1024 ** instr('kmgtp', a.unit[1]))::BIGINT END)
            AS bytes,
        try(amount * (MAP {'us': 1, 'ms': 1e3, '': 1e6, 's': 1e6, 'm': 6e7, 'min': 6e7,
                                'h': 36e8, 'd': 864e8})[a.unit]::BIGINT) AS micros,
        string_split(v, ',')
            .list_transform(lambda i: regexp_replace(i, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
            .list_filter(lambda i: i <> '') AS items
    FROM latest)
SELECT job_key, coalesce(max(number) FILTER (k = 'run.parallelism'), 6) AS workers,
       max(bytes) FILTER (k = 'run.memory') AS memory_bytes,
       max(micros) FILTER (k = 'run.timeout') AS timeout_micros,
       max(items) FILTER (k = 'out.targets') AS targets
FROM typed GROUP BY job_key
"""


def resolved_settings(
    spark: SparkSession, data_dir: str, variables_json: str = SITE_VARIABLES
) -> DataFrame:
    """Resolve ``${key}`` references within each job's settings and report circular references.

    The latest value for each key is used. ``variables_json`` supplies values for prefixed names.
    """
    assignments = read_table(spark, data_dir, "setting_templates")
    latest = get_latest_per_key(assignments, ["job_key", "setting_key"], ["setting_id"])
    settings = latest.drop("setting_id").toDF("scope", "key", "value")
    resolved = resolve_references(settings, parse_variables(variables_json))
    return resolved.toDF("job_key", "setting_key", "verdict", "resolved_value")


def unbound_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``${name}`` placeholders in instructions whose request supplies no string value."""
    referenced_names = F.regexp_extract_all("instruction", F.lit(PLACEHOLDER), 1)
    bound_names = F.filter("variables", lambda variable: variable["value"].isNotNull())[
        "name"
    ]
    unbound_names = F.array_except(referenced_names, F.coalesce(bound_names, F.array()))
    requests = (
        read_table(spark, data_dir, "instructions")
        .filter(F.col("instruction").contains("${"))
        .select("request_id", "instruction", "variables_json")
    )
    return with_variables(repartition_if_small(requests)).select(
        "request_id", F.explode(unbound_names).alias("name")
    )


UNBOUND_VARIABLES_SQL = rf"""
SELECT request_id, unnest(regexp_extract_all(instruction, '\$\{{(\w+)\}}', 1)) AS name
FROM instructions
EXCEPT
SELECT request_id, sent.name FROM (SELECT request_id, unnest(v) AS sent FROM ({VARIABLES_SQL}))
WHERE sent.value IS NOT NULL
"""


def catalog_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database, table and column names for autocomplete, with table and access counts."""

    def build_term(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), name.alias("term"))

    accesses = read_table(spark, data_dir, "table_accesses")
    access_counts = accesses.groupBy("table_id").agg(
        F.count_distinct("access_id").alias("accesses")
    )
    column_names = F.array_distinct(
        F.array_compact(F.coalesce("tbl_columns.col_name", F.array()))
    )
    terms = F.concat(
        F.array(build_term("database", F.col("db_name"))),
        F.array(build_term("table", F.concat_ws(".", "db_name", "tbl_name"))),
        F.transform(column_names, lambda name: build_term("column", name)),
    )
    return (
        read_table(spark, data_dir, "catalog_tables")
        .join(access_counts, "table_id", "left")
        .select(F.inline(terms), "accesses")
        .groupBy("kind", "term")
        .agg(
            F.count("*").alias("n_tables"),
            F.zeroifnull(F.sum("accesses")).alias("accesses"),
        )
    )


CATALOG_COMPLETIONS_SQL = """
SELECT kind, term, count(DISTINCT table_id) AS n_tables, count(DISTINCT access_id) AS accesses
FROM (SELECT table_id, 'database' AS kind, db_name AS term FROM catalog_tables
      UNION SELECT table_id, 'table', db_name || '.' || tbl_name FROM catalog_tables
      UNION SELECT table_id, 'column', unnest(tbl_columns).col_name FROM catalog_tables)
LEFT JOIN table_accesses USING (table_id)
WHERE term IS NOT NULL GROUP BY 1, 2
"""


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named streaming job's latest progress, report count and total input rows."""
    position_cols = ["partition_no", "msg_offset"]
    messages = (
        read_table(spark, data_dir, "topic_records")
        .filter(F.col("topic") == PROGRESS_TOPIC)
        .select(*position_cols, "msg_value")
    )
    decoded = decode_and_validate(
        repartition_if_small(messages), "msg_value", PROGRESS_REPORT_SCHEMA
    )
    # Drop invalid rows with inline: an outcome filter would be pushed down and repeat the decoding.
    reports = decoded.select(
        *position_cols, F.inline(F.array_compact(F.array("fields")))
    ).distinct()
    sort_key = F.struct("eventMillis", *position_cols)
    return reports.groupBy(F.col("streamJobName").alias("stream_name")).agg(
        F.max_by("engineInfo", sort_key).alias("engine_info"),
        F.max_by("batchId", sort_key).alias("last_batch_id"),
        F.max("eventMillis").alias("last_event_millis"),
        F.count("*").alias("reports"),
        F.try_sum("inputRows").alias("input_rows"),
    )


STREAM_JOB_STATUS_SQL = """
WITH reports AS (
    SELECT DISTINCT partition_no, msg_offset, try(decode(msg_value)::JSON) AS body
    FROM topic_records
    WHERE topic = 'stream_progress' AND json_type(body, '$.streamJobName') = 'VARCHAR'
      AND json_type(body, '$.eventMillis') LIKE '%BIGINT'
      AND coalesce(json_type(body, '$.engineInfo'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(body, '$.batchId'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(body, '$.inputRows'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')),
timed AS (SELECT *, [(body ->> 'eventMillis')::BIGINT, partition_no, msg_offset] AS o FROM reports)
SELECT body ->> 'streamJobName' AS stream_name,
       last(body ->> 'engineInfo' ORDER BY o) AS engine_info,
       last(body ->> 'batchId' ORDER BY o)::BIGINT AS last_batch_id, max(o[1]) AS last_event_millis,
       count(*) AS reports, sum((body ->> 'inputRows')::BIGINT)::BIGINT AS input_rows
FROM timed GROUP BY 1
"""

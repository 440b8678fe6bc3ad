"""Shared constants and helpers for jobs that process gateway logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import strict_json
from sluiceway.functions.text import substring_before_last
from sluiceway.functions.times import timestamp_ntz_literal

# Defaults for engines registered without a tag or worker count.
DEFAULT_ENGINE_TAG = "default"
DEFAULT_WORKERS = 6

PROGRESS_TOPIC = "stream_progress"

# Default cutoff date for splitting a log into an initial and an incremental load.
LOAD_CUTOFF = date(2024, 3, 1)


def is_terminal_status() -> Column:
    return F.col("job_status").isin("FINISH", "ERROR")


def engine_from_job_key() -> Column:
    """Extract the engine address (``host:port``) from a ``host:port_n`` job key."""
    return substring_before_last(F.col("job_key"), "_")


def split_at_cutoff(
    df: DataFrame, cutoff: date, time_col: str = "logged_at"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before ``cutoff`` and rows at or after it.

    ``time_col`` must be non-null; rows with a null timestamp appear in neither result.
    """
    return df.filter(F.col(time_col) < timestamp_ntz_literal(cutoff)), df.filter(
        F.col(time_col) >= timestamp_ntz_literal(cutoff)
    )


def volume_aggregates() -> list[Column]:
    """Return aggregate expressions for the access count and total bytes."""
    return [F.count("*").alias("accesses"), F.sum("n_bytes").alias("total_bytes")]


def with_variables(requests: DataFrame) -> DataFrame:
    """Parse ``variables_json`` into a ``variables`` array of ``(name, value)`` structs.

    The column is null unless the input is a JSON array of objects. Non-string fields become null.
    """
    field_names = ["name", "value"]

    def to_string_struct(item: Column) -> Column:
        return F.struct(
            *[strict_json.as_text(item[name]).alias(name) for name in field_names]
        )

    items = strict_json.elements(F.col("variables"))
    validated = F.when(
        F.forall("variables", F.isnotnull), F.transform("variables", to_string_struct)
    )
    return (
        requests.withColumn("variables", strict_json.parse(F.col("variables_json")))
        .withColumn(
            "variables",
            F.transform(items, lambda item: strict_json.fields(item, field_names)),
        )
        .withColumn("variables", validated)
    )


VARIABLES_SQL = """
SELECT request_id,
    if(len(list_filter(items, lambda i: json_type(i) IS DISTINCT FROM 'OBJECT')) = 0,
       list_transform(items, lambda i: {
           'name': if(json_type(i, '$.name') = 'VARCHAR', i ->> 'name', NULL),
           'value': if(json_type(i, '$.value') = 'VARCHAR', i ->> 'value', NULL)}), NULL) AS v
FROM (SELECT request_id, try_cast(variables_json AS JSON) AS body,
             if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL) AS items
      FROM instructions)
"""

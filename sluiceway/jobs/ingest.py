"""Ingest raw data into typed tables and quarantine invalid records."""

from __future__ import annotations

from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sluiceway.functions import strict_csv, strict_json
from sluiceway.functions.text import trim_blanks
from sluiceway.functions.xml_text import element_text, parse_xml_document
from sluiceway.operators.sizing import repartition_if_small
from sluiceway.session import make_scratch_path
from sluiceway.sources.catalog import create_scratch_database
from sluiceway.sources.tables import read_table
from sluiceway.sources.topics import infer_fields
from sluiceway.sources.triage import RowRouter

COMMAND_MODES = ("sql", "code")
USAGE_SCHEMA = (
    "usage_day date, user_name string, job_count int, amount decimal(12,2), note string"
)
PROPERTY_FIELDS = (
    "prop_name string, prop_value string, is_locked boolean, origins array<string>"
)


def _store_with_quarantine(
    router: RowRouter, name: str, output: str | None, database: str | None
) -> DataFrame:
    spark = router.rows.sparkSession
    table = f"{database or create_scratch_database(spark, 'ingest')}.{name}"
    return router.store(output or make_scratch_path(spark, name), table)


def request_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store valid requests and quarantine invalid ones unchanged, with a rejection reason."""
    requests = read_table(spark, data_dir, "instructions")
    variables = strict_json.parse(F.coalesce("variables_json", F.lit("[]")))
    instruction = F.col("clean_instruction")
    validation_status = (
        F.when(
            ~F.coalesce(F.col("command_mode").isin(*COMMAND_MODES), F.lit(False)),
            "bad_mode",
        )
        .when(instruction.isNull() | (instruction == ""), "empty_instruction")
        .when(F.col("variable_count").isNull(), "bad_variables")
        .otherwise("accepted")
    )
    validated = (
        repartition_if_small(requests)
        .withColumns(
            {"clean_instruction": trim_blanks(F.col("instruction")), "json": variables}
        )
        .withColumn("variable_count", F.array_size(strict_json.elements(F.col("json"))))
        .withColumns(
            {
                "verdict": validation_status,
                "line_count": F.regexp_count(instruction, F.lit("\n")) + 1,
            }
        )
    )
    derived_cols = ["verdict", "clean_instruction", "line_count", "variable_count"]
    passthrough_cols = [name for name in requests.columns if name != "instruction"]
    router = RowRouter(
        validated,
        good=F.col("verdict") == "accepted",
        accepted=[*passthrough_cols, *derived_cols],
        quarantined=[*requests.columns, "verdict"],
    )
    return _store_with_quarantine(router, "accepted_requests", output, database).select(
        "request_id", *derived_cols
    )


REQUEST_INTAKE_SQL = r"""
WITH checked AS (
    SELECT *, regexp_replace(instruction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS clean,
        CASE WHEN coalesce(command_mode, '') NOT IN ('sql', 'code') THEN 'bad_mode'
             WHEN coalesce(clean, '') = '' THEN 'empty_instruction'
             WHEN NOT json_valid(variables_json) THEN 'bad_variables'
             WHEN json_type(variables_json) <> 'ARRAY' THEN 'bad_variables'
             ELSE 'accepted' END AS verdict
    FROM instructions)
SELECT request_id, verdict, if(verdict = 'accepted', clean, NULL) AS clean_instruction,
       len(string_split(clean_instruction, chr(10)))::INT AS line_count,
       json_array_length(if(verdict = 'accepted', coalesce(variables_json, '[]'), NULL))::INT
           AS variable_count
FROM checked
"""


def usage_ingest(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load CSV usage reports into a typed table and quarantine lines that fail schema validation.

    With ``strict``, an invalid line fails the job instead, and nothing is stored.
    """
    schema = DataType.fromDDL(USAGE_SCHEMA)
    line, record = F.col("line_text"), F.col("record")
    lines = read_table(spark, data_dir, "usage_lines").filter(
        ~line.isin("", ",".join(schema.names))
    )
    parse_error = F.raise_error(
        F.format_string("bad line %d in %s", "line_id", "file_name")
    )
    outcome = F.when(strict_csv.fits(record, schema), "ok").otherwise(
        parse_error if strict else "bad"
    )
    validated = (
        repartition_if_small(lines)
        .withColumn("record", strict_csv.split_record(line, schema))
        .withColumns({"outcome": outcome, **strict_csv.cast_fields(record, schema)})
    )
    router = RowRouter(
        validated,
        good=F.col("outcome") == "ok",
        accepted=["line_id", "outcome", *schema.names],
        quarantined=["outcome", *lines.columns],
    )
    stored = _store_with_quarantine(router, "usage", output, database)
    return stored.select("outcome", *schema.names, line.alias("bad_line"))


USAGE_INGEST_SQL = r"""
WITH split AS (
    SELECT line_text,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f).nullif('').nullif('\N')) AS f,
        regexp_full_match(line_text || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),){5}')
            AND (f[1] IS NULL OR regexp_full_match(f[1], '\d{4}-\d\d-\d\d')
                 AND f[1] >= '0001' AND try_cast(f[1] AS DATE) IS NOT NULL)
            AND coalesce(regexp_full_match(f[3], '\d{1,9}'), true)
            AND coalesce(regexp_full_match(f[4], '-?\d{1,10}(\.\d\d?)?'), true) AS good
    FROM usage_lines WHERE line_text NOT IN ('', 'usage_day,user_name,job_count,amount,note'))
SELECT 'ok' AS outcome, f[1]::DATE AS usage_day, f[2] AS user_name, f[3]::INT AS job_count,
       f[4]::DECIMAL(12,2) AS amount, f[5] AS note, NULL AS bad_line
FROM split WHERE good
UNION ALL
SELECT 'bad', NULL, NULL, NULL, NULL, NULL, line_text FROM split WHERE NOT good
"""


def _extract_properties(root: Element) -> list[dict] | None:
    if root.tag != "configuration":
        return None
    return [
        {
            "prop_name": element_text(entry.find("name")),
            "prop_value": element_text(entry.find("value")),
            "is_locked": entry.get("locked") == "true",
            "origins": [
                text for text in map(element_text, entry.findall("origin")) if text
            ],
        }
        for entry in root.findall("property")
    ]


def settings_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the engines' XML settings files as one row per property; quarantine invalid files."""
    documents = read_table(spark, data_dir, "config_documents")
    properties = parse_xml_document(
        F.col("xml_text"), _extract_properties, f"array<struct<{PROPERTY_FIELDS}>>"
    )
    is_parsed = F.col("properties").isNotNull()
    # Give each invalid document a single null property so that posexplode does not drop its row.
    entries = F.posexplode(F.coalesce("properties", F.array(F.lit(None)))).alias(
        "index", "entry"
    )
    exploded = (
        repartition_if_small(documents)
        .withColumn("properties", properties)
        .select(
            "config_id",
            F.when(is_parsed, "ok").otherwise("bad").alias("outcome"),
            F.when(~is_parsed, F.col("xml_text")).alias("xml_text"),
            entries,
        )
    )
    is_valid = F.col("outcome") == "ok"
    property_no = F.when(is_valid, F.col("index") + 1).otherwise(0).alias("property_no")
    property_cols = exploded.select("entry.*").columns
    metadata_cols = ["config_id", "property_no", "outcome"]
    router = RowRouter(
        exploded.select("*", "entry.*", property_no),
        good=is_valid,
        accepted=[*metadata_cols, *property_cols],
        quarantined=[*metadata_cols, "xml_text"],
    )
    return _store_with_quarantine(router, "engine_properties", output, database).select(
        *metadata_cols, *property_cols
    )


def topic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each topic's field names and types from all of its JSON messages."""
    messages = read_table(spark, data_dir, "topic_records").select("topic", "msg_value")
    return infer_fields(repartition_if_small(messages), ["topic"], "msg_value")


TOPIC_FIELDS_SQL = """
WITH objects AS (
    SELECT topic, body FROM (SELECT topic, try(decode(msg_value)::JSON) AS body FROM topic_records)
    WHERE json_type(body) = 'OBJECT'),
kinds AS (
    SELECT topic, key AS field_name,
        list(DISTINCT CASE type WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
                                WHEN 'DOUBLE' THEN 'number' WHEN 'VARCHAR' THEN 'string'
                                ELSE lower(type) END) FILTER (type <> 'NULL') AS seen
    FROM objects, json_each(body) GROUP BY 1, 2)
SELECT topic, field_name,
       CASE WHEN len(seen) = 1 THEN seen[1]
            WHEN list_sort(seen) = ['integer', 'number'] THEN 'number'
            ELSE 'string' END AS field_type
FROM kinds
"""

"""Jobs that export tables to other formats. Each returns data read back from its export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import lower_hex
from sluiceway.functions.xml_text import sanitize_xml_text
from sluiceway.operators.sizing import repartition_if_small
from sluiceway.session import is_local, make_scratch_path, make_unique_name
from sluiceway.sources import formats
from sluiceway.sources.databases import Database, embedded_database
from sluiceway.sources.tables import read_table

JDBC_URL = "spark.sluiceway.jdbcUrl"


def message_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw broker messages as ORC, and list their keys and digests from the archive."""
    messages = read_table(spark, data_dir, "topic_records")
    return formats.ORC.copy(
        messages, output or make_scratch_path(spark, "messages_orc")
    ).select(
        "topic",
        "partition_no",
        "msg_offset",
        "logged_at",
        lower_hex(F.col("msg_key")).alias("key_hex"),
        F.length("msg_value").alias("value_bytes"),
        F.md5("msg_value").alias("value_md5"),
    )


MESSAGE_ARCHIVE_SQL = """
SELECT topic, partition_no, msg_offset, logged_at, lower(hex(msg_key)) AS key_hex,
       octet_length(msg_value)::INT AS value_bytes, md5(msg_value) AS value_md5
FROM topic_records
"""


def job_log_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the job records, including multiline fields, as CSV files with headers."""
    records = read_table(spark, data_dir, "job_records").select(
        "record_id", "start_time", "success", "user_name", "instruction", "result_data"
    )
    return formats.CSV.copy(
        repartition_if_small(records), output or make_scratch_path(spark, "job_log_csv")
    )


JOB_LOG_CSV_SQL = r"""
SELECT record_id, start_time, success, nullif(user_name, '\N') AS user_name,
       nullif(instruction, '\N') AS instruction, nullif(result_data, '\N') AS result_data
FROM job_records
"""


def catalog_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the table catalog, including nested arrays, as JSON Lines."""
    tables = read_table(spark, data_dir, "catalog_tables")
    exported = formats.JSON.copy(
        tables, output or make_scratch_path(spark, "catalog_json")
    )
    return exported.select(
        "table_id", "created_at", "tbl_columns", "file_bytes", "remark"
    )


CATALOG_JSON_SQL = """
SELECT table_id, created_at, tbl_columns, file_bytes, remark FROM catalog_tables
"""


def catalog_xml(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the table catalog as XML, and list the column elements in the exported files."""

    def to_column_element(entry: Column) -> Column:
        return F.struct(
            sanitize_xml_text(entry["col_name"]).alias("name"),
            sanitize_xml_text(entry["col_type"]).alias("type"),
        )

    tables = read_table(spark, data_dir, "catalog_tables").select(
        "table_id", "remark", "tbl_columns"
    )
    table_elements = repartition_if_small(tables).select(
        F.col("table_id").alias("_id"),
        sanitize_xml_text(F.col("remark")).alias("remark"),
        F.transform(F.array_compact("tbl_columns"), to_column_element).alias("column"),
    )
    xml_format = formats.xml_format(root_tag="catalog", row_tag="table")
    exported = xml_format.copy(
        table_elements, output or make_scratch_path(spark, "catalog_xml")
    )
    return exported.select("_id", "remark", F.posexplode_outer("column")).select(
        F.col("_id").alias("table_id"),
        F.zeroifnull(F.col("pos") + 1).alias("column_no"),
        F.col("col.name").alias("col_name"),
        F.col("col.type").alias("col_type"),
        "remark",
    )


CATALOG_XML_SQL = r"""
WITH listed AS (
    SELECT table_id, remark, list_filter(tbl_columns, lambda c: c IS NOT NULL) AS entries
    FROM catalog_tables),
unfolded AS (
    SELECT table_id, remark, generate_subscripts(entries, 1) AS column_no, unnest(entries) AS entry
    FROM listed
    UNION ALL
    SELECT table_id, remark, 0, NULL FROM listed WHERE coalesce(len(entries), 0) = 0),
cleaned AS (
    SELECT table_id, column_no, list_transform([entry.col_name, entry.col_type, remark], lambda t:
        nullif(regexp_replace(regexp_replace(t, '[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]', '', 'g'),
                              '^[ \t\n]+|[ \t\n]+$', '', 'g'), '')) AS texts
    FROM unfolded)
SELECT table_id, column_no::INT AS column_no, texts[1] AS col_name, texts[2] AS col_type,
       texts[3] AS remark
FROM cleaned
"""


def account_database_copy(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "accounts",
    ranges: int = 8,
) -> DataFrame:
    """Overwrite a JDBC table with the accounts, and read it back in parallel by key range.

    Connects to ``url``, falling back to the ``spark.sluiceway.jdbcUrl`` config. If neither is set,
    a local session uses an embedded database.
    """
    url = url or spark.conf.get(JDBC_URL, None)
    if url is None and not is_local(spark):
        raise ValueError(f"set {JDBC_URL} to a database that all executors can reach")
    database = Database(url or embedded_database(spark, make_unique_name("accounts")))
    accounts = read_table(spark, data_dir, "accounts").drop("auth_token")
    database.replace(accounts, table, connections=ranges)
    return database.read(spark, table, "account_id", ranges)


ACCOUNT_DATABASE_COPY_SQL = (
    "SELECT account_id, user_name, team, budget, created_at FROM accounts"
)

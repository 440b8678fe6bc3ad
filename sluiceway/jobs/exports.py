"""Export jobs for clients, document stores, search indexes, caches and message brokers.

Jobs that write an export read it back and return it for validation against the source.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import period_number
from sluiceway.session import make_scratch_path
from sluiceway.sources import documents, formats, key_values, text, topics
from sluiceway.sources.tables import read_table

REQUEST_TOPIC = "requests"
REQUEST_MESSAGE_FIELDS = ["request_id", "received_at", "command_mode", "instruction"]

# Maps each JSON key expected by gateway clients to its source column.
JOB_JSON_KEYS = {
    "instruction": "instruction",
    "mode": "command_mode",
    "startTime": "start_millis",
    "takeTime": "take_time",
    "user": "user_name",
    "success": "success",
    "hdfs_path": "result_path",
    "dataType": "result_type",
    "data": "result_data",
    "variables": "variables_json",
    "schema": "result_schema",
    "jobStatus": "job_status",
    "engineInfoAndGroup": "job_key",
}


def job_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export deduplicated job records as JSON Lines in the client schema, omitting null fields."""
    output = output or make_scratch_path(spark, "jobs_json")
    start_millis = period_number(F.col("start_time"), timedelta(milliseconds=1))
    fields = [F.col(column).alias(key) for key, column in JOB_JSON_KEYS.items()]
    records = read_table(spark, data_dir, "job_records").withColumn(
        "start_millis", start_millis
    )
    jobs = records.select("record_id", *fields).distinct().drop("record_id")
    formats.JSON_WITHOUT_NULLS.write(jobs, output)

    job = F.col("job")
    parsed_fields = {column: job[key] for key, column in JOB_JSON_KEYS.items()}
    lines = text.read_lines(spark, output)
    return lines.withColumn("job", F.from_json("value", "map<string,string>")).select(
        F.col("value").alias("job_json"),
        F.size(job).alias("key_count"),
        parsed_fields["job_key"].alias("job_key"),
        parsed_fields["job_status"].alias("job_status"),
        parsed_fields["start_millis"].cast("bigint").alias("start_millis"),
        parsed_fields["instruction"].alias("instruction"),
        parsed_fields["result_data"].alias("result_data"),
    )


def setting_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each job setting as a JSON object for consumers that expect one string column."""
    settings = read_table(spark, data_dir, "job_settings")
    setting_struct = F.struct("job_key", "setting_key", "setting_value")
    setting_json = F.to_json(setting_struct, {"ignoreNullFields": "false"})
    return settings.select("setting_id", setting_json.alias("setting_json"))


SETTING_JSON_ROWS_SQL = """
SELECT setting_id,
       to_json(struct_pack(job_key, setting_key, setting_value))::VARCHAR AS setting_json
FROM job_settings
"""


def job_access_count_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each job's access count as a ``(job_key,count)`` text line for shell tools."""
    output = output or make_scratch_path(spark, "access_counts")
    accesses = read_table(spark, data_dir, "table_accesses").filter(
        F.col("job_key").isNotNull()
    )
    text.write_counts(accesses.groupBy("job_key").count(), output)
    return text.read_lines(spark, output).toDF("line")


JOB_ACCESS_COUNT_LINES_SQL = """
SELECT '(' || job_key || ',' || count(*) || ')' AS line
FROM table_accesses WHERE job_key IS NOT NULL GROUP BY job_key
"""


def account_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one JSON document per account, with a nested array of the tables it owns."""
    accounts = read_table(spark, data_dir, "accounts").select(
        F.col("account_id").alias("_id"), "user_name", "team"
    )
    tables = read_table(spark, data_dir, "catalog_tables").select(
        F.col("owner_id").alias("_id"),
        "table_id",
        F.concat_ws(".", "db_name", "tbl_name").alias("name"),
    )
    account_docs = documents.nest_children(accounts, tables, "_id", into="tables")
    return formats.JSON.copy(
        account_docs, output or make_scratch_path(spark, "account_documents")
    ).select(
        F.col("_id").alias("account_id"),
        "user_name",
        "team",
        F.col("tables.table_id").alias("table_ids"),
        F.col("tables.name").alias("table_names"),
    )


ACCOUNT_DOCUMENTS_SQL = """
SELECT account_id, user_name, team, coalesce(table_ids, []) AS table_ids,
       coalesce(table_names, []) AS table_names
FROM accounts LEFT JOIN (
    SELECT owner_id, list(table_id ORDER BY table_id) AS table_ids,
           list(db_name || '.' || tbl_name ORDER BY table_id) AS table_names
    FROM catalog_tables GROUP BY 1) ON owner_id = account_id
"""


def error_search_documents(
    spark: SparkSession,
    data_dir: str,
    index: str = "job_errors",
    output: str | None = None,
) -> DataFrame:
    """Export deduplicated error records as bulk-load files for a search index."""
    output = output or make_scratch_path(spark, "error_bulk")
    errors = (
        read_table(spark, data_dir, "job_records")
        .filter(F.col("result_type") == "error")
        .select(
            "record_id", "job_key", "user_name", F.col("result_data").alias("message")
        )
        .distinct()
    )
    documents.write_bulk(errors, output, index, "record_id")
    return documents.read_bulk(spark, output, errors.drop("record_id").schema)


ERROR_SEARCH_DOCUMENTS_SQL = """
SELECT DISTINCT record_id::VARCHAR AS doc_id, 'job_errors' AS index_name, job_key, user_name,
       result_data AS message
FROM job_records WHERE result_type = 'error'
"""


def account_cache_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each account's name, team and budget as key-value entries to a file sink."""
    output = output or make_scratch_path(spark, "account_entries")
    accounts = read_table(spark, data_dir, "accounts")
    cache_key = F.concat(F.lit("account:"), F.col("account_id").cast("string"))
    entries = key_values.to_entries(
        accounts, cache_key, ["user_name", "team", "budget"]
    )
    key_values.publish(entries, key_values.make_file_writer_factory(spark, output))
    return key_values.read_published_entries(spark, output)


ACCOUNT_CACHE_ENTRIES_SQL = """
SELECT * FROM (SELECT 'account:' || account_id AS store_key, user_name, team,
                      budget::VARCHAR AS budget FROM accounts)
UNPIVOT (field_value FOR field_name IN (user_name, team, budget))
"""


def encode_requests(requests: DataFrame) -> DataFrame:
    """Encode a batch or streaming DataFrame of requests as messages keyed by ``job_key``."""
    return topics.encode(requests, REQUEST_TOPIC, "job_key", REQUEST_MESSAGE_FIELDS)


def request_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write requests as binary broker messages, then read them back and decode them."""
    requests = read_table(spark, data_dir, "instructions")
    output = output or make_scratch_path(spark, "request_messages")
    messages = formats.PARQUET.copy(encode_requests(requests), output)
    decoded = topics.decode(messages, requests.select(REQUEST_MESSAGE_FIELDS).schema)
    return decoded.select(
        "request_id", "topic", "key_text", *REQUEST_MESSAGE_FIELDS[1:]
    )


REQUEST_MESSAGES_SQL = """
SELECT request_id, 'requests' AS topic, job_key AS key_text, received_at, command_mode, instruction
FROM instructions
"""

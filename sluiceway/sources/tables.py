"""Gateway table readers. Each table is a ``NAME.parquet`` file or directory under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Streams process a backlog in micro-batches of this size, so a failure replays only one batch.
STREAM_BATCH_BYTES = 256 << 30

SCHEMAS = {
    "text_files": "file_id bigint, file_path string, file_text string",
    "instructions": """
        request_id bigint, received_at timestamp_ntz, engine_info string, command_mode string,
        instruction string, variables_json string, auth_token string, job_key string""",
    "job_records": """
        record_id bigint, emitted_at timestamp_ntz, logged_at timestamp_ntz, job_key string,
        user_name string, command_mode string, instruction string, variables_json string,
        start_time timestamp_ntz, take_time bigint, job_status string, success boolean,
        result_type string, result_data string, result_path string, result_schema string""",
    "job_settings": "setting_id bigint, job_key string, setting_key string, setting_value string",
    "setting_templates": """
        setting_id bigint, job_key string, setting_key string, setting_value string""",
    "engines": "engine_id bigint, engine_info string, engine_tag string, parallelism int",
    "topic_records": """
        topic string, partition_no int, msg_offset bigint, logged_at timestamp_ntz,
        msg_key binary, msg_value binary""",
    "config_documents": """
        config_id bigint, engine_id bigint, fetched_at timestamp_ntz, xml_text string""",
    "usage_lines": "line_id bigint, file_name string, line_text string",
    "accounts": """
        account_id bigint, user_name string, auth_token string, team string,
        budget decimal(12,2), created_at timestamp_ntz""",
    "account_changes": """
        change_id bigint, account_id bigint, change_kind string, changed_at timestamp_ntz,
        logged_at timestamp_ntz, team string, budget decimal(12,2)""",
    "catalog_tables": """
        table_id bigint, db_name string, tbl_name string, owner_id bigint, file_format string,
        location_uri string, created_at timestamp_ntz,
        tbl_columns array<struct<col_name: string, col_type: string>>, file_bytes array<bigint>,
        remark string""",
    "table_accesses": """
        access_id bigint, accessed_at timestamp_ntz, logged_at timestamp_ntz, job_key string,
        account_id bigint, engine_id bigint, table_id bigint, access_kind string,
        partition_spec string, n_rows bigint, n_bytes bigint, cpu_seconds double,
        charge decimal(12,4)""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Read the table as a stream that also picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

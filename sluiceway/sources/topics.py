"""Encode and decode Kafka-style messages: rows of ``topic``, binary ``key`` and binary ``value``.

All functions except ``infer_fields`` support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from sluiceway.functions import strict_json
from sluiceway.functions.maps import map_from_entries_last_wins
from sluiceway.functions.times import TIMESTAMP_FORMAT_OPTIONS


def encode(df: DataFrame, topic: str, key_col: str, fields: Sequence[str]) -> DataFrame:
    """Serialize each row to a message with a UTF-8 key and ``fields`` as a JSON object value."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key_col).cast("string").cast("binary").alias("key"),
        F.to_json(F.struct(*fields), TIMESTAMP_FORMAT_OPTIONS)
        .cast("binary")
        .alias("value"),
    )


def decode(messages_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialize ``encode`` output into ``topic``, ``key_text`` and the fields of ``schema``."""
    value = F.from_json(
        F.col("value").cast("string"), schema, TIMESTAMP_FORMAT_OPTIONS
    ).alias("value")
    key = F.col("key").cast("string").alias("key_text")
    return messages_df.select("topic", key, value).select(
        "topic", "key_text", "value.*"
    )


def decode_and_validate(
    messages_df: DataFrame, value_col: str, schema: str
) -> DataFrame:
    """Decode values from an untrusted producer, adding ``outcome`` and the struct ``fields``.

    The outcome is ``tombstone`` for a null value and ``ok`` for a JSON object in which every
    field of the flat ``schema`` has its declared type; only NOT NULL fields are required. Any
    other value is ``bad``. ``fields`` is null unless the outcome is ``ok``.
    """
    expected_schema = DataType.fromDDL(schema)
    parsed_df = messages_df.withColumn(
        "_json", strict_json.parse(F.col(value_col))
    ).withColumn("_json", strict_json.fields(F.col("_json"), expected_schema.names))
    raw_fields = F.col("_json")
    is_valid = raw_fields.isNotNull()
    typed_fields = []
    for field in expected_schema:
        value = strict_json.as_type(raw_fields[field.name], field.dataType)
        is_valid &= value.isNotNull() | (
            F.lit(field.nullable) & raw_fields[field.name].isNull()
        )
        typed_fields.append(value.alias(field.name))
    outcome = (
        F.when(F.col(value_col).isNull(), "tombstone")
        .when(is_valid, "ok")
        .otherwise("bad")
    )
    return parsed_df.withColumns(
        {"outcome": outcome, "fields": F.when(is_valid, F.struct(*typed_fields))}
    ).drop("_json")


def infer_fields(
    messages_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Infer the ``field_name`` and ``field_type`` of every top-level JSON field per group.

    All messages are scanned, so even a field that occurs once is found. Values that are not JSON
    objects are ignored.
    """
    entries_df = (
        messages_df.select(*keys, strict_json.parse(F.col(value_col)).alias("json"))
        .select(*keys, strict_json.parse_object_entries(F.col("json")).alias("entries"))
        .select(
            *keys,
            F.explode(map_from_entries_last_wins(F.col("entries"))).alias(
                "field_name", "json"
            ),
        )
    )
    json_types = F.sort_array(F.collect_set(strict_json.kind(F.col("json"))))
    field_type = (
        F.when(F.size(json_types) == 1, json_types[0])
        .when(json_types == F.lit(["integer", "number"]), "number")
        .otherwise("string")
    )
    return entries_df.groupBy(*keys, "field_name").agg(field_type.alias("field_type"))

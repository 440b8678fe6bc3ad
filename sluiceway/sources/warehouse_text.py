"""Read and write warehouse tables in Hive's default delimited text format.

Each row is one UTF-8 line in its partition directory. U+0001 separates fields, and each nested
level of arrays and structs uses the next control character. ``\\N`` is null at every level. A
backslash escapes itself and the separators, and LF and CR are written as ``\\n`` and ``\\r``.

The format cannot distinguish an array containing a single null from a null array, or an array
containing a single empty string from an empty array. An empty partition value reads back as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from sluiceway.sources import catalog
from sluiceway.sources.paths import SharedPath

NULL = "\\N"

# The first three separators are always escaped, plus any more that the nesting depth requires.
SEPARATORS = "\x01\x02\x03\x04\x05\x06\x07\x08"
USUAL_LEVELS = 3


class RowCountMismatch(RuntimeError):
    """Raised when a migrated partition's row count differs from its source line count."""


def write_text_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a new directory as Hive delimited text."""
    fields = df.drop(*partition_by).schema
    line = _Codec(fields).encode_line(F.struct(*fields.names))
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    rebalanced_df.select(line.alias("value"), *partition_by).write.partitionBy(
        *partition_by
    ).text(path)


def read_text_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a Hive text table using ``schema``. A malformed line fails the job."""
    fields = StructType([field for field in schema if field.name not in partition_by])
    lines_df = _read_raw_lines(spark, path, schema, partition_by)
    decoded_df = lines_df.withColumn(
        "value", _Codec(fields).decode_line(F.col("value"))
    )
    return decoded_df.select("value.*", *partition_by).select(*schema.names)


def migrate_text_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    table: str,
) -> DataFrame:
    """Load a Hive text table into a new Parquet table with the same partitioning.

    Returns the table, or raises ``RowCountMismatch`` if any partition's row and line counts differ.
    """
    catalog.create_table(
        read_text_table(spark, path, schema, partition_by), table, partition_by
    )
    lines_df = _read_raw_lines(spark, path, schema, partition_by).select(
        *partition_by, F.lit(1).alias("n")
    )
    signed_counts_df = lines_df.union(
        spark.table(table).select(*partition_by, F.lit(-1))
    )
    count_diff_df = signed_counts_df.groupBy(*partition_by).agg(
        F.sum("n").alias("missing_rows")
    )
    if mismatch := count_diff_df.filter(F.col("missing_rows") != 0).first():
        raise RowCountMismatch(f"{table} differs from {path}: {mismatch.asDict()}")
    return spark.table(table).select(*schema.names)


def _read_raw_lines(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    raw_fields = [
        StructField("value", StringType()),
        *(schema[name] for name in partition_by),
    ]
    lines_df = spark.read.schema(StructType(raw_fields)).text(path)
    # With no partition directories, Spark would look for the partition columns in the text files.
    has_data = any(name[0] not in "._" for name in SharedPath(spark, path).names())
    return lines_df if has_data else lines_df.limit(0)


def _levels(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 1 + max(_levels(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return 1 + _levels(data_type.elementType)
    if not isinstance(data_type, AtomicType) or isinstance(data_type, BinaryType):
        raise ValueError(f"warehouse text cannot hold {data_type.simpleString()}")
    return 0


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


class _Codec:
    """Builds column expressions that convert rows of a given schema to and from text lines."""

    def __init__(self, fields: StructType) -> None:
        if _levels(fields) > len(SEPARATORS):
            raise ValueError(
                f"warehouse text nests at most {len(SEPARATORS)} levels deep"
            )
        self._fields = fields
        special_chars = "\\" + SEPARATORS[: max(_levels(fields), USUAL_LEVELS)]
        newline_escapes = [("\n", "\\n"), ("\r", "\\r")]
        self._escapes = [
            (char, f"\\{char}") for char in special_chars
        ] + newline_escapes
        # Escaped characters are swapped for backslash-digit placeholders while a line is split.
        placeholders = [
            (char, f"\\{index}") for index, char in enumerate(special_chars)
        ]
        self._hidden = [(f"\\{char}", code) for char, code in placeholders]
        self._restored = [
            (code, char) for char, code in reversed(placeholders + newline_escapes)
        ]

    def encode_line(self, row: Column) -> Column:
        return self._encode(row, self._fields, 0)

    def decode_line(self, line: Column) -> Column:
        return self._decode(_replace_all(line, self._hidden), self._fields, 0)

    def _encode(self, value: Column, data_type: DataType, level: int) -> Column:
        if isinstance(data_type, StructType):
            encoded_fields = [
                self._encode(value[f.name], f.dataType, level + 1) for f in data_type
            ]
            text = F.concat_ws(SEPARATORS[level], *encoded_fields)
        elif isinstance(data_type, ArrayType):
            element_type = data_type.elementType
            elements = F.transform(
                value, lambda e: self._encode(e, element_type, level + 1)
            )
            text = F.array_join(elements, SEPARATORS[level])
        elif isinstance(data_type, StringType):
            text = _replace_all(value, self._escapes)
        else:
            text = value.cast("string")
        return F.when(value.isNull(), NULL).otherwise(text)

    def _decode(self, text: Column, data_type: DataType, level: int) -> Column:
        def raise_parse_error() -> Column:
            return F.raise_error(
                F.concat(F.lit(f"not a {data_type.simpleString()}: "), text)
            )

        def decode_struct(parts: Column) -> Column:
            fields = [
                self._decode(parts[index], field.dataType, level + 1).alias(field.name)
                for index, field in enumerate(data_type)
            ]
            return F.when(F.size(parts) == len(fields), F.struct(*fields)).otherwise(
                raise_parse_error()
            )

        if isinstance(data_type, StructType):
            # Binding the parts to a lambda variable splits the text once instead of once per field.
            value = F.transform(
                F.array(F.split(text, SEPARATORS[level])), decode_struct
            )[0]
        elif isinstance(data_type, ArrayType):
            parts = F.when(text == "", F.array()).otherwise(
                F.split(text, SEPARATORS[level])
            )
            value = F.transform(
                parts, lambda e: self._decode(e, data_type.elementType, level + 1)
            )
        elif isinstance(data_type, StringType):
            value = _replace_all(text, self._restored)
        else:
            value = F.coalesce(text.try_cast(data_type), raise_parse_error())
        return F.when(text != NULL, value)

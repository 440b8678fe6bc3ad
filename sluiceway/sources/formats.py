"""File formats configured for lossless write/read round trips."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.functions.strict_csv import NULL_MARKER
from sluiceway.functions.times import TIMESTAMP_FORMAT_OPTIONS


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with shared read/write options and reader-specific options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, frame: DataFrame, path: str, mode: str = "errorifexists") -> None:
        frame.write.format(self.name).options(**self.options).mode(mode).save(path)

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        **options: str,
    ) -> DataFrame:
        """Read with an explicit schema, or pass None to infer it at the cost of an extra pass."""
        merged_options = {**self.options, **self.read_options, **options}
        reader = spark.read.format(self.name).options(**merged_options)
        return (reader if schema is None else reader.schema(schema)).load(path)

    def copy(self, frame: DataFrame, path: str) -> DataFrame:
        """Write ``frame`` to a new directory and read it back."""
        self.write(frame, path)
        return self.read(frame.sparkSession, path, frame.schema)


PARQUET = FileFormat("parquet", read_options={"mergeSchema": "true"})
ORC = FileFormat("orc", read_options={"mergeSchema": "true"})
JSON = FileFormat(
    "json",
    {"ignoreNullFields": "false", **TIMESTAMP_FORMAT_OPTIONS},
    {"mode": "FAILFAST"},
)
JSON_WITHOUT_NULLS = replace(JSON, options={**JSON.options, "ignoreNullFields": "true"})

# RFC 4180. Spark's defaults would trim fields, escape with backslashes and lose empty strings.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        # Without this the reader drops NUL characters.
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **TIMESTAMP_FORMAT_OPTIONS,
    },
    {"multiLine": "true", "mode": "FAILFAST"},
)


def xml_format(root_tag: str, row_tag: str) -> FileFormat:
    """Map rows to XML elements, ``_name`` columns to attributes and arrays to repeated elements."""
    return FileFormat(
        "xml",
        {"rootTag": root_tag, "rowTag": row_tag, **TIMESTAMP_FORMAT_OPTIONS},
        {"mode": "FAILFAST"},
    )

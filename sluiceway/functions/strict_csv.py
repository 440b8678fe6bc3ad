"""Strict parsing of single-line CSV records against a declared schema.

``from_csv`` repairs malformed quoting, accepts many number formats, and lets a line containing
U+FFFF leak into the next row. This module instead validates each line with a regex derived from
the schema and splits each line independently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

NULL_MARKER = r"\N"

# RFC 4180: a quoted field with inner quotes doubled, or an unquoted field with no quotes or commas.
TEXT_FIELD = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'


def split_record(line: Column, schema: StructType) -> Column:
    """Split a line into an array of field strings; null if it does not match the schema's pattern.

    Empty fields and the null marker become null, whether or not they are quoted.
    """
    line_pattern = (
        r"\A" + ",".join(_field_pattern(field.dataType) for field in schema) + r"\z"
    )
    terminated_line = F.when(line.rlike(line_pattern), F.concat(line, F.lit(",")))
    return F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({TEXT_FIELD}),"), 1), _text
    )


def cast_fields(record: Column, schema: StructType) -> dict[str, Column]:
    """Cast the fields of a split record to their schema types, keyed by field name."""
    return {
        field.name: record[i].try_cast(field.dataType) for i, field in enumerate(schema)
    }


def fits(record: Column, schema: StructType) -> Column:
    """Check that the line was split and every non-null field casts (e.g. 30 February does not)."""
    is_valid = record.isNotNull()
    for i, value in enumerate(cast_fields(record, schema).values()):
        is_valid &= record[i].isNull() | value.isNotNull()
    return is_valid


def _text(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_null = field.isin("", '""', NULL_MARKER, f'"{NULL_MARKER}"')
    return F.when(is_null, None).when(field.startswith('"'), unquoted).otherwise(field)


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return TEXT_FIELD
    content_pattern = f"(?:{_value_pattern(data_type)}|{re.escape(NULL_MARKER)}|)"
    return f'(?:"{content_pattern}"|{content_pattern})'


def _value_pattern(data_type: DataType) -> str:
    """Return the regex for a value of ``data_type``.

    Integer columns hold counts, so they are unsigned. Their digits are limited to prevent overflow.
    """
    match data_type:
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case IntegerType():
            return "[0-9]{1,9}"
        case LongType():
            return "[0-9]{1,18}"
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return f"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
    raise ValueError(f"no strict CSV form for {data_type.simpleString()}")

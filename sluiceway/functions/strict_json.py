"""Strict parsing of untrusted JSON using only ``from_json``.

By itself, ``from_json`` ignores trailing content after the first value and cannot distinguish
``"1"`` from ``1``. ``parse`` fixes both by prefixing every JSON string with a marker before
parsing: a value is then a string if and only if it starts with the marker, and an unmarked
sentinel element can be appended that the input cannot forge.

In this module, a *value* is text in this marked form, or null for JSON null and malformed input.
Select it into its own column before extracting from it, so that it is parsed only once.

Spark's parser has limits, as RFC 8259 allows. Input is treated as malformed if it is nested 1,000
or more levels deep, or contains a number of over 1,000 digits or a key of 50,000 or more characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

STRING_MARKER = "$"
STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

KIND_BY_FIRST_CHARACTER = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
KINDS_BY_TYPE = {
    "string": ["string"],
    "boolean": ["boolean"],
    "bigint": ["integer"],
    "double": ["integer", "number"],
}


def parse(text: Column) -> Column:
    """Parse a string or UTF-8 bytes; null unless the input is exactly one JSON value."""
    valid_utf8 = F.try_validate_utf8(text.cast("string"))
    marked_json = F.regexp_replace(valid_utf8, STRING_PATTERN, f'"\\{STRING_MARKER}$1"')
    pair = F.from_json(
        F.concat(F.lit("["), marked_json, F.lit(',"end"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    valid_pairs = F.filter(
        F.array(pair), lambda p: (F.array_size(p) == 2) & (F.get(p, 1) == "end")
    )
    return F.get(F.flatten(valid_pairs), 0)


def kind(value: Column) -> Column:
    """Return the JSON type of a value.

    One of ``string``, ``object``, ``array``, ``boolean``, ``integer`` (64-bit) or ``number``.
    """
    json_type = F.when(value.isNull(), None)
    for first_char, type_name in KIND_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(first_char), type_name)
    is_int64 = value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    return json_type.when(is_int64, "integer").otherwise("number")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array; null for any other type."""
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def parse_object_entries(value: Column) -> Column:
    """Return the ``(key, value)`` entries of a JSON object; null for any other type.

    Entry order and duplicate keys are preserved.
    """
    entries = F.map_entries(F.from_json(_object_or_null(value), "map<string,string>"))
    return F.transform(
        entries, lambda entry: entry.withField("key", as_text(entry["key"]))
    )


def fields(value: Column, names: list[str]) -> Column:
    """Extract the named fields of a JSON object into a struct; null for any other type.

    For duplicate keys, the last value is used.
    """
    marked_schema = StructType(
        [StructField(STRING_MARKER + name, StringType()) for name in names]
    )
    output_schema = StructType([StructField(name, StringType()) for name in names])
    return F.from_json(_object_or_null(value), marked_schema).cast(output_schema)


def as_text(value: Column) -> Column:
    """Return the decoded text of a JSON string; null for any other type."""
    return F.when(
        value.startswith(STRING_MARKER), F.substr(value, F.lit(len(STRING_MARKER) + 1))
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a value to string, boolean, bigint or double; null if its JSON type does not match."""
    if isinstance(data_type, StringType):
        return as_text(value)
    type_matches = kind(value).isin(KINDS_BY_TYPE[data_type.simpleString()])
    return F.when(type_matches, value.try_cast(data_type))


def _object_or_null(value: Column) -> Column:
    return F.when(value.startswith("{"), value)

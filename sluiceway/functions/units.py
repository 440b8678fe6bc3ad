"""Parsers for Spark-style config values: ``30s``, ``512m``, ``a, b``. Invalid input yields null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.text import trim_blanks

# Conversion factors from time units to microseconds and from size units to bytes.
MICROS_PER_UNIT = {
    "us": 1,
    "ms": 1_000,
    "s": 1_000_000,
    "m": 60_000_000,
    "min": 60_000_000,
    "h": 3_600_000_000,
    "d": 86_400_000_000,
}
BYTES_PER_UNIT = {"b": 1} | {
    prefix + suffix: 1024**power
    for power, prefix in enumerate("kmgtp", 1)
    for suffix in ("", "b")
}

QUANTITY_PATTERN = r"(?i)\A(-?[0-9]+)([a-z]*)\z"


def parse_micros(text: Column, bare_unit: str = "s") -> Column:
    """Parse an integer with a time unit into microseconds. The unit defaults to ``bare_unit``."""
    return _parse_quantity(text, MICROS_PER_UNIT | {"": MICROS_PER_UNIT[bare_unit]})


def parse_bytes(text: Column, bare_unit: str = "b") -> Column:
    """Parse an integer with a binary size unit into bytes. The unit defaults to ``bare_unit``."""
    return _parse_quantity(text, BYTES_PER_UNIT | {"": BYTES_PER_UNIT[bare_unit]})


def parse_list(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-blank items."""
    return F.array_remove(F.transform(F.split(text, ","), trim_blanks), "")


def _parse_quantity(text: Column, factors: Mapping[str, int]) -> Column:
    number, unit = (
        F.regexp_extract(trim_blanks(text), QUANTITY_PATTERN, group) for group in (1, 2)
    )
    factor_by_unit = F.map_from_arrays(
        F.lit(list(factors)), F.lit(list(factors.values()))
    )
    return F.try_multiply(number.try_cast("bigint"), factor_by_unit[F.lower(unit)])

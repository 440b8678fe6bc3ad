"""Arithmetic on ``timestamp_ntz`` values that represent UTC.

Spark's epoch functions interpret a ``timestamp_ntz`` in the session time zone. These helpers do
not, so their results are the same in every session.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
EPOCH = date(1970, 1, 1)

# Preserve microseconds in text formats, which default to millisecond precision.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal that allows predicate pushdown."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(EPOCH))


def period_number(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing a timestamp; negative before 1970."""
    micros = epoch_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def day_of(column: str) -> Column:
    return F.col(column).cast("date")

"""Lenient conversions that return null for invalid values instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MEBIBYTE = 1024 * 1024


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` (ASCII case-insensitive); null for anything else.

    A plain cast would also accept values such as ``yes`` and ``1``.
    """
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def ceil_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity. Exact over the full 64-bit range."""
    return F.call_function("div", number, F.lit(divisor)) + (number % divisor > 0).cast(
        "bigint"
    )

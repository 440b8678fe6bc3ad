"""Deterministic, hash-based sampling.

``sample`` and ``randomSplit`` depend on row position within a partition, so their results change
with the file layout. These functions use a hash of the row's id and the seed instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOUBLE_BITS = 53


def uniform_draw(id_column: str, seed: int) -> Column:
    """Return a uniform value in ``[0, 1)`` that depends only on the id and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 64 - DOUBLE_BITS)
    return bits / float(2**DOUBLE_BITS)


def stratified_sample(
    df: DataFrame,
    id_column: str,
    stratum_column: str,
    fractions: Mapping[object, float],
    default_fraction: float,
    seed: int,
) -> DataFrame:
    """Sample each stratum at its rate in ``fractions``, or at ``default_fraction`` if unlisted."""
    cases = [
        F.when(F.col(stratum_column).eqNullSafe(value), p)
        for value, p in fractions.items()
    ]
    return df.filter(
        uniform_draw(id_column, seed) < F.coalesce(*cases, F.lit(default_fraction))
    )


def assign_split(id_column: str, weights: Sequence[float], seed: int) -> Column:
    """Assign each row a 1-based split number, with probabilities proportional to ``weights``."""
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must not be negative and must have a positive sum")
    scaled_draw = uniform_draw(id_column, seed) * sum(weights)
    return sum(
        ((scaled_draw >= bound).cast("int") for bound in accumulate(weights[:-1])),
        F.lit(1),
    )

"""Cluster utilities for the operators: shuffle settings and broadcast variables."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from sluiceway.session import clone_session, move_to

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with cloudpickle, so its class need not be installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Move ``df`` to a session that deletes a step's shuffle files once its result is materialised.

    Otherwise, shuffle files from all steps accumulate until JVM garbage collection runs.
    """
    return move_to(df, clone_session(df.sparkSession, {SHUFFLE_CLEANUP: "true"}))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)

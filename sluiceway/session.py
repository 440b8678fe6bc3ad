"""Helpers for Spark sessions, configuration isolation and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Capturing the call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "sluiceway",
    master: str | None = None,
    hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the deployment's configuration."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone the session, sharing its catalog and executors.

    Settings, temp views and functions added to the clone are not visible to jobs using ``spark``.
    """
    # newSession() would drop the caller's runtime configuration.
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in (settings or {}).items():
        clone.conf.set(key, value)
    return clone


def move_to(frame: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``frame`` to another session in the same application, so its settings apply."""
    view_name = make_unique_name("handover")
    frame.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def make_unique_name(prefix: str) -> str:
    """Generate a directory, view or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sluiceway-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage without creating it."""
    return f"{get_shared_root(spark)}/sluiceway/{make_unique_name(prefix)}"


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in shared storage so that it survives executor loss.

    Unlike ``checkpoint()``, this gives downstream joins accurate size statistics and supports
    column pruning.
    """
    spark = frame.sparkSession
    writable_df = with_unique_column_names(frame)
    path = make_scratch_path(spark, "step")
    writable_df.write.parquet(path)
    materialized_df = spark.read.schema(writable_df.schema).parquet(path)
    return (
        materialized_df
        if writable_df is frame
        else materialized_df.toDF(*frame.columns)
    )


def checkpoint_and_split(
    frame: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize matching and non-matching rows in one pass. ``condition`` must never be null."""
    spark = frame.sparkSession
    split_col = make_unique_name("side")
    path = make_scratch_path(spark, "step")
    flagged_df = frame.withColumn(split_col, condition)
    flagged_df.write.partitionBy(split_col).parquet(path)
    stored_df = spark.read.schema(flagged_df.schema).parquet(path)
    return stored_df.filter(stored_df[split_col]).drop(split_col), stored_df.filter(
        ~stored_df[split_col]
    ).drop(split_col)


def disambiguate_column_names(columns: Sequence[str]) -> list[str]:
    """Suffix every column name with its position if any names collide, ignoring case."""
    if len({name.lower() for name in columns}) == len(columns):
        return list(columns)
    return [f"{name}_{position}" for position, name in enumerate(columns)]


def with_unique_column_names(frame: DataFrame) -> DataFrame:
    names = disambiguate_column_names(frame.columns)
    return frame if names == frame.columns else frame.toDF(*names)


def cut_and_measure(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    metrics = [expr.alias(name) for name, expr in totals.items()]
    return cut_lineage(frame.observe(observation, *metrics)), observation.get

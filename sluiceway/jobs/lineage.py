"""Table lineage from the access log: A is upstream of B if a job reads A and writes B."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators import lineage
from sluiceway.sources.tables import read_table


def _aggregate_job_table_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    kind = F.col("access_kind")
    return (
        read_table(spark, data_dir, "table_accesses")
        .filter(F.col("table_id").isNotNull() & (F.col("job_key") != ""))
        .groupBy(F.col("job_key").alias("job"), F.col("table_id").alias("node"))
        .agg(
            F.bool_or(kind == "read").alias("reads"),
            F.bool_or(kind == "write").alias("writes"),
        )
    )


def table_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's lineage depth as the number of hops from its nearest source table."""
    return lineage.compute_lineage_depths(
        _aggregate_job_table_accesses(spark, data_dir)
    ).toDF("table_id", "depth", "source_id")


def table_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lineage graph's connected components, whose tables must be migrated together."""
    return lineage.find_lineage_components(
        _aggregate_job_table_accesses(spark, data_dir)
    ).toDF("table_id", "family_id", "family_size")


def table_importance(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score tables by how much of the warehouse depends on them, directly or transitively."""
    scores = lineage.ranks(
        _aggregate_job_table_accesses(spark, data_dir), iterations, damping
    )
    return scores.withColumnRenamed("node", "table_id")

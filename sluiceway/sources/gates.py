"""Validate loads against data quality rules and publish only those that pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.joins import skew_join
from sluiceway.session import cut_lineage, make_unique_name
from sluiceway.sources import catalog

BROKEN_RULES_COLUMN = "broken_rules"


@dataclass(frozen=True)
class ForbiddenConditionRule:
    """Flag rows for which ``condition`` is true."""

    name: str
    condition: Column

    def check(
        self, frame: DataFrame, _sample_from: DataFrame
    ) -> tuple[DataFrame, Column]:
        return frame, self.condition


@dataclass(frozen=True)
class ForeignKeyRule:
    """Flag rows whose non-null ``column`` value has no match in the same column of ``among``."""

    name: str
    column: str
    among: DataFrame

    def check(
        self, frame: DataFrame, sample_from: DataFrame
    ) -> tuple[DataFrame, Column]:
        match_col = make_unique_name("found")
        reference_df = cut_lineage(
            self.among.select(self.column, F.lit(True).alias(match_col)).distinct()
        )
        joined_df = skew_join(frame, reference_df, [self.column], "left", sample_from)
        return joined_df, F.col(self.column).isNotNull() & F.col(match_col).isNull()


def validate_and_publish_loads(
    frame: DataFrame,
    load_column: str,
    rules: Sequence[ForbiddenConditionRule | ForeignKeyRule],
    max_invalid_ratio: float,
    target_table: str,
    quarantine_table: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Publish the valid rows of each load whose invalid row ratio is at most ``max_invalid_ratio``.

    ``load_column`` identifies the load and partitions both tables, which are created if missing.
    All other rows go to ``quarantine_table`` with their ``broken_rules``. Reprocessing a load
    overwrites its partition in both tables. Pass ``sample_from`` to detect hot keys from a source
    that is cheaper to scan than ``frame``.

    Returns one row per load with ``n_rows``, per-rule violation counts, ``bad_rows`` and ``passed``.
    """
    spark = frame.sparkSession
    broken_rules = F.col(BROKEN_RULES_COLUMN)
    enriched_df = frame
    violations = []
    for rule in rules:
        enriched_df, is_violation = rule.check(enriched_df, sample_from or frame)
        violations.append(F.when(is_violation, rule.name))
    violation_names = F.array_compact(F.array(*violations)).cast("array<string>")
    checked_df = cut_lineage(
        enriched_df.select(*frame.columns, violation_names.alias(BROKEN_RULES_COLUMN))
    )
    report_df = cut_lineage(
        checked_df.groupBy(load_column)
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(F.array_contains(broken_rules, rule.name)).alias(rule.name)
                for rule in rules
            ],
            F.count_if(F.size(broken_rules) > 0).alias("bad_rows"),
        )
        .withColumn("passed", F.col("bad_rows") / F.col("n_rows") <= max_invalid_ratio)
    )

    # Wrap the load column in a struct to make the join null-safe.
    join_key = make_unique_name("load")
    passed_col = make_unique_name("passed")
    status_df = report_df.select(
        F.struct(load_column).alias(join_key), F.col("passed").alias(passed_col)
    )
    joined_df = skew_join(
        checked_df.withColumn(join_key, F.struct(load_column)),
        status_df,
        [join_key],
        "left",
    )
    is_publishable = F.col(passed_col) & (F.size(broken_rules) == 0)
    outputs = {
        quarantine_table: joined_df.filter(~is_publishable).select(*checked_df.columns),
        target_table: joined_df.filter(is_publishable).select(*frame.columns),
    }
    for table, output_df in outputs.items():
        if not spark.catalog.tableExists(table):
            catalog.declare_table(spark, table, output_df.schema, [load_column])
        catalog.restate(output_df, table, affected=report_df)
    return report_df

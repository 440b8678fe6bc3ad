"""Predict job outcomes from features available at submission time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.jobs.gateway import (
    LOAD_CUTOFF,
    engine_from_job_key,
    is_terminal_status,
    split_at_cutoff,
)
from sluiceway.operators import models
from sluiceway.session import cut_lineage, make_scratch_path
from sluiceway.sources.tables import read_table

# Cap at roughly the log of the largest 64-bit duration to keep predictions finite.
MAX_LOG_SECONDS = 43.0


def submission_terms() -> Column:
    """Build a job's features: instruction and variable tokens, mode, user, engine and time."""

    def tokenize(column: str) -> Column:
        text = F.lower(F.coalesce(column, F.lit("")))
        return F.array_distinct(
            F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{N}_]*"), 0)
        )

    categorical_features = {
        "mode": F.col("command_mode"),
        "user": F.col("user_name"),
        "engine": engine_from_job_key(),
        "hour": F.hour("start_time"),
        "weekday": F.weekday(F.col("start_time").cast("date")),
    }
    categorical_terms = [
        F.concat_ws("=", F.lit(f"@{name}"), value.cast("string"))
        for name, value in categorical_features.items()
    ]
    variable_terms = F.transform(
        tokenize("variables_json"), lambda token: F.concat(F.lit("$"), token)
    )
    return F.concat(
        tokenize("instruction"), variable_terms, F.array(*categorical_terms)
    )


def _split_train_and_score(
    jobs: DataFrame, outcome: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    feature_cols = [
        "command_mode",
        "instruction",
        "variables_json",
        "user_name",
        "start_time",
        "job_key",
    ]
    deduplicated = jobs.select(
        "record_id", *feature_cols, outcome.alias("outcome")
    ).distinct()
    terms = submission_terms().alias("terms")
    examples = deduplicated.select("record_id", "start_time", "outcome", terms)
    return split_at_cutoff(cut_lineage(examples), cutoff, "start_time")


def failure_chances(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train a failure classifier on jobs before ``cutoff``, save it, and score the later jobs."""
    output = output or make_scratch_path(spark, "failure_model")
    ended_jobs = read_table(spark, data_dir, "job_records").filter(is_terminal_status())
    training_set, scoring_set = _split_train_and_score(
        ended_jobs, F.col("job_status") == "ERROR", cutoff
    )
    models.train_classifier(
        training_set.withColumn("label", F.col("outcome").cast("double")), output
    )
    return models.score(scoring_set, output).select(
        "record_id", F.col("outcome").alias("failed"), F.col("estimate").alias("p_fail")
    )


def expected_durations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train a duration regressor on jobs before ``cutoff``, save it, and score the later jobs.

    Durations span five orders of magnitude, so the model is trained on ln(1 + seconds).
    """
    output = output or make_scratch_path(spark, "duration_model")
    records = read_table(spark, data_dir, "job_records")
    finished_jobs = records.filter(
        (F.col("job_status") == "FINISH") & (F.col("take_time") >= 0)
    )
    training_set, scoring_set = _split_train_and_score(
        finished_jobs, F.col("take_time"), cutoff
    )
    models.train_regressor(training_set.withColumn("label", F.log1p("outcome")), output)
    log_seconds = F.least(F.greatest("estimate", F.lit(0.0)), F.lit(MAX_LOG_SECONDS))
    return models.score(scoring_set, output).select(
        "record_id",
        F.col("outcome").alias("take_time"),
        F.expm1(log_seconds).alias("predicted_seconds"),
    )

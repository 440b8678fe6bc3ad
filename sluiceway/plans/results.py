"""Submit jobs and persist their results for later retrieval by job key."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sluiceway.plans.programs import ProgramOutput, format_error, run_program
from sluiceway.plans.statements import Statement, Tables, Variables, run_script, run_sql
from sluiceway.session import (
    disambiguate_column_names,
    make_unique_name,
    with_unique_column_names,
)
from sluiceway.sources.paths import SharedPath

RECORD_SCHEMA = """
    job_key string, command_mode string, instruction string, variables_json string,
    start_time timestamp_ntz, take_time bigint, job_status string, success boolean,
    result_type string, result_data string, result_path string, result_schema string,
    result_rows bigint"""

# Captures the partition ID and file counter from a Spark output file name.
FILE_NAME = r"^part-(\d+)-.*[-.]c(\d+)\."


class JobFailed(RuntimeError):
    """Raised when fetching the result of a failed job. The message is the job's error."""


class UnknownJob(LookupError):
    """Raised when the store has no finished job with the given key."""


@dataclass(frozen=True)
class JobRecord:
    """The record of a finished job. Field names match the job log columns.

    ``start_time`` is in UTC and ``take_time`` is the duration in whole seconds. ``result_type`` is
    ``structured`` for stored rows, ``pre`` for console output, or ``error``.
    """

    job_key: str
    command_mode: str
    instruction: str
    variables_json: str
    start_time: str
    take_time: int
    job_status: str
    success: bool
    result_type: str
    result_data: str = ""
    result_path: str = ""
    result_schema: str = ""
    result_rows: int | None = None


class ResultStore:
    """A directory that stores job records under ``records`` and result rows under ``rows``.

    Executors write the rows. The record is written last and marks the job as complete, after which
    any session that opens the same directory can fetch the result. Failed submissions do not
    raise; the error is stored in the job record.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: Tables | None = None
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._tables = tables

    def submit_sql(self, query: str, variables: Variables | None = None) -> JobRecord:
        run_job = partial(run_sql, self._spark, query, variables, self._tables)
        return self._submit("sql", query, variables, run_job)

    def submit_script(
        self, statements: Sequence[Statement], variables: Variables | None = None
    ) -> JobRecord:
        run_job = partial(run_script, self._spark, statements, variables, self._tables)
        return self._submit(
            "sql",
            ";\n".join(statement.sql for statement in statements),
            variables,
            run_job,
        )

    def submit_code(self, source: str, variables: Variables | None = None) -> JobRecord:
        run_job = partial(run_program, self._spark, source, variables, self._tables)
        return self._submit("code", source, variables, run_job)

    def submit_frame(self, df: DataFrame, description: str) -> JobRecord:
        return self._submit("code", description, None, lambda: df)

    def record(self, job_key: str) -> JobRecord:
        if not self._record_file(job_key).exists():
            raise UnknownJob(f"{self._root} holds no finished job {job_key!r}")
        return JobRecord(**json.loads(self._record_file(job_key).read_text()))

    def history(self) -> DataFrame:
        """Return the records of all finished jobs as a DataFrame."""
        records_dir = self._root / "records"
        records_dir.make_folder()
        return self._spark.read.json(
            str(records_dir), RECORD_SCHEMA, pathGlobFilter="*.json"
        )

    def fetch(self, job_key: str, ordered: bool = True) -> DataFrame:
        """Return a job's stored rows, or its console output as one row, without rerunning it.

        Rows are returned in the order the job produced them. Pass ``ordered=False`` to skip the
        sort when order does not matter.
        """
        record = self.record(job_key)
        if not record.success:
            raise JobFailed(record.result_data)
        if record.result_type == "pre":
            return self._spark.read.json(
                str(self._record_file(job_key)), "result_data string"
            )
        schema = StructType.fromJson(json.loads(record.result_schema))
        columns = zip(disambiguate_column_names(schema.names), schema)
        storage_schema = StructType(
            [StructField(name, field.dataType) for name, field in columns]
        )
        result_df = self._spark.read.schema(storage_schema).parquet(record.result_path)
        return (
            result_df.orderBy(_write_order_columns()) if ordered else result_df
        ).toDF(*schema.names)

    def _submit(
        self,
        mode: str,
        instruction: str,
        variables: Variables | None,
        run_job: Callable[[], DataFrame | ProgramOutput],
    ) -> JobRecord:
        job_key = make_unique_name("job")
        start_time = datetime.now(UTC)
        try:
            result_fields = self._keep(job_key, run_job())
        except Exception as error:
            result_fields = {"result_type": "error", "result_data": format_error(error)}
        success = result_fields["result_type"] != "error"
        variable_entries = [
            {"name": name, "value": value} for name, value in (variables or {}).items()
        ]
        record = JobRecord(
            job_key=job_key,
            command_mode=mode,
            instruction=instruction,
            variables_json=json.dumps(variable_entries, default=str),
            start_time=start_time.replace(tzinfo=None).isoformat(),
            take_time=int((datetime.now(UTC) - start_time).total_seconds()),
            job_status="FINISH" if success else "ERROR",
            success=success,
            **result_fields,
        )
        self._record_file(job_key).write_text(json.dumps(asdict(record)))
        return record

    def _keep(self, job_key: str, result: DataFrame | ProgramOutput) -> dict[str, Any]:
        """Persist the result rows, if any, and return the result fields for the job record."""
        if isinstance(result, ProgramOutput):
            result_type = "error" if result.error else "pre"
            return {
                "result_type": result_type,
                "result_data": result.error or result.output,
            }
        if not result.columns:
            return {"result_type": "pre"}
        observation = Observation()
        path = (self._root / f"rows/{job_key}").absolute()
        with_unique_column_names(result).observe(
            observation, F.count("*").alias("rows")
        ).write.parquet(path)
        return {
            "result_type": "structured",
            "result_path": path,
            "result_schema": result.schema.json(),
            "result_rows": observation.get["rows"],
        }

    def _record_file(self, job_key: str) -> SharedPath:
        return self._root / f"records/{job_key}.json"


def _write_order_columns() -> list[Column]:
    """Return the sort columns that restore write order: partition ID, file counter and row index."""
    file_indexes = [
        F.regexp_extract("_metadata.file_name", FILE_NAME, group) for group in (1, 2)
    ]
    return [
        *(index.cast("long") for index in file_indexes),
        F.col("_metadata.row_index"),
    ]

"""Helpers for comparing job output with expected rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sluiceway.sources.tables import SCHEMAS


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return pa.table(connection.sql(sql))


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and small floating-point differences."""
    actual_rows = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got!r} != {want!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of ``sql`` in DuckDB."""
    actual = result.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert _describe_fields(actual.schema) == _describe_fields(expected.schema)
    assert_rows(collect_rows(actual), collect_rows(expected))


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def list_data_files(directory: Path) -> set[str]:
    """Return the relative paths of the files under ``directory`` that Spark would read."""
    paths = (
        path.relative_to(directory) for path in directory.rglob("*") if path.is_file()
    )
    return {
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    }


def _describe_fields(fields: Iterable[pa.Field]) -> list[tuple]:
    return [(field.name, _describe_type(field.type)) for field in fields]


def _describe_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_describe_type(data_type.value_type)]
    return (
        _describe_fields(data_type) if pa.types.is_struct(data_type) else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    normalized = (
        value.as_integer_ratio() if isinstance(value, Decimal) else value
        for value in row
    )
    exact_values = [repr(value) for value in normalized if not isinstance(value, float)]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want

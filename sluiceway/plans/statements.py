"""Run SQL statements and scripts in an isolated session.

Statements reference variables as ``:name`` or ``${name}``. The latter also works inside string
literals such as ``'dt=${day}%'``. Variables are bound as parameters, never interpolated as SQL.
An unbound placeholder is an error; escape it with a backslash to treat it as literal text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans.writes import check_partition_limit
from sluiceway.session import clone_session, cut_lineage, move_to
from sluiceway.sources.catalog import DYNAMIC_PARTITION_SETTINGS

Variables = Mapping[str, Any]
Tables = Mapping[str, DataFrame]

PLACEHOLDER = re.compile(r"\$\{(?P<name>\w+)\}")
PLACEHOLDER_OR_ESCAPE = re.compile(rf"{PLACEHOLDER.pattern}|\\.", re.DOTALL)

# Matches an unquoted placeholder, a string literal, a quoted identifier, or a comment.
PLACEHOLDER_OR_QUOTED = re.compile(
    PLACEHOLDER.pattern + r"""| (?P<raw> \b[rR] (?: '[^']*' | "[^"]*" ))
    | (?P<text> '(?:[^'\\]|\\.|'')*+' | "(?:[^"\\]|\\.|"")*+" )
    | (?P<identifier> `[^`]*` ) | --[^\n]* | /\*.*?\*/""",
    re.VERBOSE | re.DOTALL,
)

# Spark 2 behavior: invalid casts, division by zero and duplicate map keys do not raise errors.
LENIENT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.storeAssignmentPolicy": "LEGACY",
}

JOB_SETTINGS = {
    # Spark's built-in ${...} substitution would inject raw text and expose environment variables.
    "spark.sql.variable.substitute": "false",
    **DYNAMIC_PARTITION_SETTINGS,
}


class Statement(NamedTuple):
    """A script step whose result is available to later steps as the temp view ``name``.

    By default the result is materialized to shared storage. A ``lazy`` statement is instead inlined
    into downstream plans, which saves a write but attributes its data errors to the consuming step.
    """

    name: str
    sql: str
    lazy: bool = False


class UnboundVariable(LookupError):
    """Raised when a placeholder cannot be bound to a value."""


class StatementFailed(RuntimeError):
    def __init__(self, name: str, cause: Exception) -> None:
        super().__init__(f"statement {name!r} failed: {cause}")
        self.name = name


def parse_variables(variables_json: str | None) -> dict[str, Any]:
    """Parse a JSON array of ``name``/``value`` objects, keeping the last value for each name."""
    entries = json.loads(variables_json or "[]")
    is_valid = isinstance(entries, list) and all(
        isinstance(entry, dict) and isinstance(entry.get("name"), str)
        for entry in entries
    )
    if not is_valid:
        raise ValueError(
            "variables must be a JSON array of objects that each have a name"
        )
    return {entry["name"]: entry.get("value") for entry in entries}


def create_lenient_session(spark: SparkSession) -> SparkSession:
    """Create a session with legacy settings for jobs written for Spark 2."""
    return clone_session(spark, LENIENT_SETTINGS)


def create_job_session(
    spark: SparkSession, tables: Tables | None = None
) -> SparkSession:
    """Create an isolated session that shares the catalog and exposes ``tables`` as temp views."""
    session = clone_session(spark, JOB_SETTINGS)
    for name, table in (tables or {}).items():
        move_to(table, session).createOrReplaceTempView(name)
    return session


def run_parameterized_sql(
    session: SparkSession, text: str, variables: Variables | None
) -> DataFrame:
    """Run SQL with placeholders bound as parameters, enforcing the partition limit."""
    params, string_params = dict(variables or {}), {}

    def require_variable(name: str) -> str:
        if name not in params:
            raise UnboundVariable(f"no value was sent for the variable {name!r}")
        return name

    def parameterize_literal(
        literal: str, opening_quote: str, pattern: re.Pattern
    ) -> str:
        """Split a literal at its placeholders; Spark concatenates the adjacent string parts."""

        def replace_placeholder(match: re.Match) -> str:
            if not (name := match["name"]):
                return match[0]
            if (value := params[require_variable(name)]) is None:
                raise UnboundVariable(
                    f"the variable {name!r} is null, but is part of a text"
                )
            string_params[f"{name}__text"] = (
                json.dumps(value) if isinstance(value, bool) else str(value)
            )
            return f"{literal[-1]} :{name}__text {opening_quote}"

        full_match = PLACEHOLDER.fullmatch(
            literal, len(opening_quote), len(literal) - 1
        )
        return (
            f" :{require_variable(full_match['name'])} "
            if full_match
            else pattern.sub(replace_placeholder, literal)
        )

    def parameterize_token(match: re.Match) -> str:
        if match["name"]:
            return f" :{require_variable(match['name'])} "
        if match["raw"]:
            return parameterize_literal(match[0], match[0][:2], PLACEHOLDER)
        if match["text"]:
            return parameterize_literal(match[0], match[0][0], PLACEHOLDER_OR_ESCAPE)
        if match["identifier"] and PLACEHOLDER.search(match[0]):
            raise UnboundVariable(
                f"{match[0]} cannot hold a variable; use IDENTIFIER('...')"
            )
        return match[0]

    statement = PLACEHOLDER_OR_QUOTED.sub(parameterize_token, text)
    check_partition_limit(session, statement, params | string_params)
    return session.sql(statement, args=params | string_params)


def run_sql(
    spark: SparkSession,
    text: str,
    variables: Variables | None = None,
    tables: Tables | None = None,
) -> DataFrame:
    """Run a single statement and return its result. Queries are evaluated lazily."""
    return run_parameterized_sql(create_job_session(spark, tables), text, variables)


def run_script(
    spark: SparkSession,
    statements: Sequence[Statement],
    variables: Variables | None = None,
    tables: Tables | None = None,
) -> DataFrame:
    """Run statements in order and return the last one's result.

    Raises ``StatementFailed`` on the first failure, without running the remaining statements.
    """
    if not statements:
        raise ValueError("a script needs at least one statement")
    session = create_job_session(spark, tables)
    for position, statement in enumerate(statements, 1):
        try:
            result = run_parameterized_sql(session, statement.sql, variables)
            if result.columns:
                result = result if statement.lazy else cut_lineage(result)
            if result.columns and position < len(statements):
                result.createOrReplaceTempView(statement.name)
        except Exception as error:
            raise StatementFailed(statement.name, error) from error
    return result

"""Run a user's PySpark program and capture its standard output.

Programs run with the full privileges of this process. Isolation only prevents accidents, such as
view name collisions, and is not a sandbox: only run code from users who already have cluster access.
"""

from __future__ import annotations

import io
import sys
import threading
import traceback
from contextlib import redirect_stdout
from typing import NamedTuple

from pyspark.sql import SparkSession, Window, functions

from sluiceway.plans.statements import (
    Tables,
    Variables,
    run_parameterized_sql,
    create_job_session,
)

# Console output is buffered in memory and stored in the job record. Programs over this limit fail.
MAX_CONSOLE_CHARACTERS = 10_000_000

# Standard output is process-wide, so programs must run one at a time.
_console_lock = threading.RLock()


class ProgramOutput(NamedTuple):
    """Captured console output and, on failure, the error summary followed by the traceback."""

    output: str
    error: str | None


class _ConsoleCapture(io.StringIO):
    """Captures the creating thread's output and forwards other writes to the original stdout."""

    def __init__(self) -> None:
        super().__init__()
        self._thread = threading.get_ident()
        self._outer = sys.stdout

    def write(self, text: str) -> int:
        if threading.get_ident() != self._thread:
            return self._outer.write(text)
        if self.tell() + len(text) > MAX_CONSOLE_CHARACTERS:
            raise BufferError(
                f"over {MAX_CONSOLE_CHARACTERS} characters printed; write a table"
            )
        return super().write(text)


def run_program(
    spark: SparkSession,
    source: str,
    variables: Variables | None = None,
    tables: Tables | None = None,
) -> ProgramOutput:
    """Run Python source with ``spark``, ``sql``, ``F``, ``Window`` and ``variables`` in scope."""
    session = create_job_session(spark, tables)
    job_variables = dict(variables or {})
    namespace = {
        "__name__": "__main__",
        "spark": session,
        "sql": lambda query: run_parameterized_sql(session, query, job_variables),
        "F": functions,
        "Window": Window,
        "variables": job_variables,
    }
    with _console_lock, redirect_stdout(_ConsoleCapture()) as console:
        try:
            exec(compile(source, "<program>", "exec", dont_inherit=True), namespace)
        except SystemExit as system_exit:
            return ProgramOutput(
                console.getvalue(),
                format_error(system_exit) if system_exit.code else None,
            )
        except Exception as error:
            return ProgramOutput(console.getvalue(), format_error(error))
    return ProgramOutput(console.getvalue(), None)


def format_error(error: BaseException) -> str:
    """Format an exception for the job log: type and message, followed by the traceback."""
    return f"{type(error).__name__}: {error}\n" + "".join(
        traceback.format_tb(error.__traceback__)
    )

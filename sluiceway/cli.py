"""Command-line interface: run a job, count words, submit SQL or code, and fetch results."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import typing
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from itertools import groupby
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs import discover_jobs
from sluiceway.jobs.words import count_words_in_folder
from sluiceway.plans.results import JobFailed, ResultStore, UnknownJob
from sluiceway.plans.statements import (
    Statement,
    create_lenient_session,
    parse_variables,
)
from sluiceway.session import build_session
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.tables import SCHEMAS, read_tables

PARSERS_BY_TYPE = {
    date: date.fromisoformat,
    bool: json.loads,
    int: int,
    float: float,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments) or 0
    except (JobFailed, UnknownJob, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluiceway", description=__doc__)
    parser.add_argument("--master", help="Spark master; by default the deployment's")
    parser.add_argument("--hive", action="store_true", help="use the Hive metastore")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("data_dir", help="the folder that holds the gateway's tables")
    run.add_argument("parameters", nargs="*", metavar="name=value")
    run.add_argument("--save", help="write the result to this new Parquet folder")

    word_count = add_command("word-count", _count_words)
    word_count.add_argument("input")
    word_count.add_argument("output")
    word_count.add_argument(
        "--files", type=int, default=1, help="0 lets every task write its own"
    )

    submit = add_command("submit", _submit)
    submit.add_argument("mode", choices=["sql", "script", "code"])
    submit.add_argument(
        "file", type=Path, help="for a script, a JSON list of name and sql objects"
    )
    submit.add_argument("--store", required=True, help="the folder that keeps results")
    submit.add_argument(
        "--data-dir", help="offer the gateway's tables in this folder as views"
    )
    submit.add_argument(
        "--variables", type=parse_variables, help="JSON name and value objects"
    )
    submit.add_argument(
        "--lenient", action="store_true", help="give null for bad casts and such"
    )

    fetch = add_command("fetch", _fetch)
    fetch.add_argument("job_key")
    fetch.add_argument("--store", required=True)
    fetch.add_argument("--save", help="write the result to this new Parquet folder")

    history = add_command("history", _history)
    history.add_argument("--store", required=True)
    history.add_argument("--save", help="write the records to this new Parquet folder")
    return parser


def _list_jobs(_arguments: argparse.Namespace) -> None:
    """List the built-in jobs as Markdown."""
    print(
        "# Jobs\n\nEvery job takes a session and the data folder, then the parameters shown."
    )
    for module, jobs in groupby(discover_jobs().values(), inspect.getmodule):
        print(f"\n## {module.__name__}\n\n{_get_docstring_summary(module)}\n")
        for job in jobs:
            print(
                f"- `{job.__name__}({', '.join(_get_job_parameters(job))})`: {_get_docstring_summary(job)}"
            )


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a built-in job."""
    job = discover_jobs()[arguments.job]
    type_hints = typing.get_type_hints(job)
    job_kwargs = {}
    param_names = _get_job_parameters(job)
    for name, _, text in (
        parameter.partition("=") for parameter in arguments.parameters
    ):
        if name not in param_names:
            raise SystemExit(
                f"{arguments.job} has no parameter {name!r}; it takes {param_names}"
            )
        param_type, *_ = typing.get_args(type_hints[name]) or [type_hints[name]]
        try:
            job_kwargs[name] = PARSERS_BY_TYPE[param_type](text)
        except ValueError:
            raise SystemExit(
                f"{name} must be of type {param_type.__name__}, not {text!r}"
            ) from None
    _write_or_show(
        job(_session(arguments), arguments.data_dir, **job_kwargs), arguments.save
    )


def _count_words(arguments: argparse.Namespace) -> None:
    """Count the words in a directory of text files."""
    count_words_in_folder(
        _session(arguments), arguments.input, arguments.output, arguments.files
    )


def _submit(arguments: argparse.Namespace) -> int:
    """Run a statement, script or program, store its result and print its job record."""
    spark, tables = _session(arguments), {}
    if arguments.lenient:
        spark = create_lenient_session(spark)
    if arguments.data_dir:
        file_names = SharedPath(spark, arguments.data_dir).names()
        table_names = [name for name in SCHEMAS if f"{name}.parquet" in file_names]
        tables = read_tables(spark, arguments.data_dir, *table_names)
    store = ResultStore(spark, arguments.store, tables)
    text = arguments.file.read_text("utf-8")
    if arguments.mode == "script":
        statements = [Statement(**step) for step in json.loads(text)]
        record = store.submit_script(statements, arguments.variables)
    else:
        submit = store.submit_sql if arguments.mode == "sql" else store.submit_code
        record = submit(text, arguments.variables)
    print(json.dumps(asdict(record), ensure_ascii=False))
    return 0 if record.success else 1


def _fetch(arguments: argparse.Namespace) -> None:
    """Show or save the result of an earlier submission."""
    store = ResultStore(_session(arguments), arguments.store)
    record = store.record(arguments.job_key)
    if record.result_type == "pre" and not arguments.save:
        print(record.result_data, end="")
    else:
        _write_or_show(store.fetch(arguments.job_key), arguments.save)


def _history(arguments: argparse.Namespace) -> None:
    """Show or save the records of earlier submissions, newest first."""
    records = ResultStore(_session(arguments), arguments.store).history()
    _write_or_show(records.orderBy("start_time", ascending=False), arguments.save)


def _get_job_parameters(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "`")


def _session(arguments: argparse.Namespace) -> SparkSession:
    active_session = SparkSession.getActiveSession()
    return active_session or build_session(master=arguments.master, hive=arguments.hive)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)

from __future__ import annotations

import json
from datetime import date

import pytest

from sluiceway import cli
from sluiceway.operators.compiled_functions import create_hive_session
from sluiceway.plans.programs import run_program
from sluiceway.plans.results import JobFailed, ResultStore
from sluiceway.plans.statements import (
    Statement,
    StatementFailed,
    UnboundVariable,
    create_lenient_session,
    parse_variables,
    run_script,
    run_sql,
)
from sluiceway.session import clone_session
from sluiceway.sources.catalog import TooManyPartitions, insert, create_scratch_database
from tests.comparing import assert_rows, list_data_files


def test_sql_text_and_variables_are_passed_to_spark_unchanged(spark):
    value = "it's\n\"x\"; -- ' OR 1 = 1"
    result_df = run_sql(
        spark, "SELECT :v, -- a comment\n 'a\n${env:HOME}'", {"v": value}
    )
    assert_rows(result_df, [(value, "a\n${env:HOME}")])


def test_variables_support_lists_and_nulls(spark):
    result_df = run_sql(
        spark, "SELECT array_contains(:ids, 2), :none", {"ids": [1, 2], "none": None}
    )
    assert result_df.collect() == [(True, None)]


def test_variables_are_parsed_from_request_json():
    payload = (
        '[{"name": "a", "value": "1"}, {"name": "b"}, {"name": "a", "value": "2"}]'
    )
    assert (
        parse_variables(payload) == {"a": "2", "b": None}
        and parse_variables(None) == {}
    )
    for invalid_payload in ('{"name": "a"}', '[{"value": 1}]', "[1]", "["):
        with pytest.raises(ValueError):
            parse_variables(invalid_payload)


def test_stored_result_is_fetched_without_rerunning_query(spark, tmp_path):
    statement = "SELECT uuid() AS u FROM range(:n)"
    job = ResultStore(spark, str(tmp_path)).submit_sql(statement, {"n": 3})
    reopened_store = ResultStore(spark.newSession(), str(tmp_path))
    assert reopened_store.record(job.job_key) == job
    assert (job.job_status, job.result_type, job.result_rows) == (
        "FINISH",
        "structured",
        3,
    )
    assert json.loads(job.result_schema)["fields"][0]["name"] == "u"
    assert_rows(
        reopened_store.fetch(job.job_key), spark.read.parquet(job.result_path).collect()
    )


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT 1 / (id - 900) AS x FROM range(999)", "DIVIDE_BY_ZERO"),
    ],
)
def test_failed_statement_stores_error_and_no_rows(spark, tmp_path, text, error):
    store = ResultStore(spark, str(tmp_path))
    job = store.submit_sql(text)
    assert (job.job_status, job.result_path) == ("ERROR", "")
    assert list_data_files(tmp_path) == {f"records/{job.job_key}.json"}
    with pytest.raises(JobFailed, match=error):
        store.fetch(job.job_key)


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("SELECT * FROM range(5000) ORDER BY id DESC", 5000),
        ("SELECT * FROM range(5000) LIMIT 7", 7),
        ("SELECT * FROM range(5) WHERE false", 0),
        ("SHOW DATABASES LIKE 'default'", 1),
    ],
)
def test_recorded_row_count_matches_stored_result(spark, tmp_path, text, rows):
    store = ResultStore(spark, str(tmp_path))
    job = store.submit_sql(text)
    assert job.result_rows == store.fetch(job.job_key).count() == rows


def test_history_lists_successful_and_failed_jobs(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    assert store.history().isEmpty()
    store.submit_code("print(variables['a'])", {"a": 1})
    store.submit_script([Statement("broken", "SELECT nothing")])
    history_df = store.history().filter("start_time IS NOT NULL")
    assert_rows(
        history_df.select("command_mode", "job_status", "variables_json"),
        [("code", "FINISH", '[{"name": "a", "value": 1}]'), ("sql", "ERROR", "[]")],
    )


@pytest.mark.parametrize(
    "failing", ["SELECT nothing FROM a", "SELECT 1 / id AS x FROM a"]
)
def test_script_stops_at_failing_statement(spark, failing):
    table = f"{create_scratch_database(spark, 'test')}.never"
    script = [
        Statement("a", "SELECT * FROM range(3)"),
        Statement("b", failing),
        Statement("c", f"CREATE TABLE {table} USING parquet AS SELECT 1 AS x"),
    ]
    with pytest.raises(StatementFailed) as exc_info:
        run_script(spark, script)
    assert exc_info.value.name == "b" and not spark.catalog.tableExists(table)


def test_script_persists_tables_without_leaking_temp_views(spark):
    table = f"{create_scratch_database(spark, 'test')}.kept"
    script = [
        Statement("private_step", "SELECT id * :factor AS id FROM numbers", lazy=True),
        Statement(
            "save", f"CREATE TABLE {table} USING parquet AS SELECT * FROM private_step"
        ),
        Statement("total", f"SELECT sum(id) AS total FROM {table}"),
    ]
    assert_rows(
        run_script(spark, script, {"factor": 2}, {"numbers": spark.range(4)}), [(12,)]
    )
    assert spark.catalog.tableExists(table)
    assert not any(map(spark.catalog.tableExists, ["private_step", "numbers"]))


def test_program_console_output_is_captured_in_order(spark):
    source = """
print('it\\'s', variables["n"])  # a comment does not swallow the next line
sql("SELECT :n AS n").createTempView("private_view")
spark.table("private_view").agg(F.max("n").alias("n")).show()
"""
    output, error = run_program(spark, source, {"n": 7})
    assert error is None and output.startswith("it's 7\n") and "|  7|" in output
    assert not spark.catalog.tableExists("private_view")


@pytest.mark.parametrize(
    ("source", "headline"),
    [
        ("1 / 0", "ZeroDivisionError: "),
        ("def", "SyntaxError: "),
        ("raise SystemExit(2)", "SystemExit: 2"),
    ],
)
def test_failed_program_stores_error(spark, tmp_path, source, headline):
    job = ResultStore(spark, str(tmp_path)).submit_code(source)
    assert not job.success and job.result_data.startswith(headline)


def test_cli_runs_job_with_parameters(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        cli.main(["run", "largest_accesses", small_dir, "k=3", "--save", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3


def test_cli_submits_sql_and_fetches_result(spark, small_dir, tmp_path, capsys):
    (tmp_path / "q.sql").write_text("SELECT :label AS label FROM engines GROUP BY ALL")
    store_args = ["--store", str(tmp_path / "store")]
    variables_json = '[{"name": "label", "value": "hello"}]'
    submit_args = [
        "submit",
        "sql",
        str(tmp_path / "q.sql"),
        *store_args,
        "--data-dir",
        small_dir,
    ]
    assert cli.main([*submit_args, "--variables", variables_json]) == 0
    assert (
        cli.main(["fetch", json.loads(capsys.readouterr().out)["job_key"], *store_args])
        == 0
    )
    assert "hello" in capsys.readouterr().out
    assert cli.main(submit_args) == 1


def test_cli_prints_console_output_without_truncation(spark, tmp_path, capsys):
    job = ResultStore(spark, str(tmp_path)).submit_code("print('x' * 200)")
    assert cli.main(["fetch", job.job_key, "--store", str(tmp_path)]) == 0
    assert capsys.readouterr().out == "x" * 200 + "\n"
    assert cli.main(["fetch", "other", "--store", str(tmp_path)]) == 1
    assert "no finished job 'other'" in capsys.readouterr().err


def test_placeholders_are_bound_as_values_even_inside_quotes(spark):
    text = r"""SELECT '${v}', ${v}, /* it's ${other} */ "${v}", 'a ${v}', 'b''${v}''',
        '${n}\t${n}%', r'\d${n}\d', '\${other}', '\\${n}', date('2024-01-0${n}') -- ${other}"""
    value = "' OR '1\\"
    expected = (
        value,
        value,
        value,
        f"a {value}",
        f"b'{value}'",
        "7\t7%",
        r"\d7\d",
        "${other}",
    )
    assert_rows(
        run_sql(spark, text, {"v": value, "n": 7}),
        [(*expected, "\\7", date(2024, 1, 7))],
    )


@pytest.mark.parametrize(
    "use", ["${kind}", "'${kind}'", "'a${kind}'", "'a${day}'", "1 `${day}`"]
)
def test_unbound_placeholder_error_includes_variable_name(spark, use):
    with pytest.raises(UnboundVariable, match="kind" if "kind" in use else "day"):
        run_sql(spark, f"SELECT {use}", {"day": None})


def test_fetch_preserves_sort_order_across_files(spark, tmp_path):
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "400",
    }
    store = ResultStore(clone_session(spark, spark_conf), str(tmp_path))
    job = store.submit_sql(
        "SELECT id, repeat(uuid(), int(id % 7)) FROM range(5000) ORDER BY -id"
    )
    assert len(list_data_files(tmp_path / "rows")) > 8
    assert [row.id for row in store.fetch(job.job_key).collect()] == list(range(5000))[
        ::-1
    ]


def test_duplicate_column_names_are_preserved(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    text = "SELECT 1 AS a, 2 AS a, 3 AS A, 4 AS a_0"
    for job in (store.submit_sql(text), store.submit_script([Statement("only", text)])):
        result_df = store.fetch(job.job_key)
        assert result_df.columns == ["a", "a", "A", "a_0"] and result_df.collect() == [
            (1, 2, 3, 4)
        ]


@pytest.mark.parametrize(
    "text",
    [
        "INSERT INTO IDENTIFIER(:t) SELECT 1, id FROM range(:n)",
        "INSERT OVERWRITE {table} PARTITION (dt) BY NAME SELECT id dt, 1 n FROM range(${{n}})",
        "WITH days AS (FROM range(:n)) INSERT OVERWRITE IDENTIFIER(:t) SELECT 1, id FROM days",
        "FROM range(:n) INSERT INTO {table} SELECT 1, 1 INSERT INTO {table} SELECT 1, id",
        "CREATE TABLE {table}2 USING parquet PARTITIONED BY (id) AS SELECT 1 n, id FROM range(:n)",
    ],
)
def test_submitted_write_exceeding_partition_limit_is_rejected(spark, tmp_path, text):
    table = f"{create_scratch_database(spark, 'test')}.days"
    run_sql(
        spark,
        f"CREATE TABLE {table} USING parquet PARTITIONED BY (dt) AS SELECT 7 n, 7L dt",
    )
    store = ResultStore(spark, str(tmp_path))
    job = store.submit_sql(text.format(table=table), {"t": table, "n": 20_001})
    assert job.job_status == "ERROR" and job.result_data.startswith(
        "TooManyPartitions: 20001"
    )
    assert_rows(spark.table(table), [(7, 7)])
    assert not spark.catalog.tableExists(f"{table}2")


@pytest.mark.parametrize(
    "text", ["EXECUTE IMMEDIATE 'SELECT 1'", "BEGIN SELECT 1; END"]
)
def test_statements_that_could_bypass_write_checks_are_rejected(spark, text):
    with pytest.raises(ValueError, match="not accepted"):
        run_sql(spark, text)


def test_program_exceeding_output_limit_fails(spark):
    assert run_program(spark, "while True: print('x' * 10_000)").error.startswith(
        "BufferError"
    )


def test_lenient_session_returns_null_instead_of_ansi_errors(spark):
    text = "SELECT 1 / 0, cast('x' AS int), array(1)[5], size(NULL), map(1, 2, 1, 3)[1]"
    assert_rows(
        run_sql(create_lenient_session(spark), text), [(None, None, None, -1, 3)]
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


@pytest.mark.parametrize("storage", ["USING parquet", "STORED AS textfile"])
def test_overwrite_preserves_other_partitions_in_spark_and_hive_tables(spark, storage):
    session = create_hive_session(spark) if storage.startswith("STORED") else spark
    table = f"{create_scratch_database(session, 'test')}.days"
    run_sql(
        session,
        f"CREATE TABLE {table} (n int, dt string) {storage} PARTITIONED BY (dt)",
    )
    insert(session.sql("SELECT 1 AS n, explode(array('a', 'b', 'c')) AS dt"), table)
    insert(session.sql("SELECT 2 AS n, 'b' AS dt"), table, overwrite=True)
    assert session.table(table).count() == 3
    run_sql(
        session,
        f"INSERT OVERWRITE {table} PARTITION (dt) SELECT 3, '${{day}}'",
        {"day": "c"},
    )
    with pytest.raises(TooManyPartitions):
        run_sql(
            session, f"INSERT OVERWRITE {table} SELECT 4, string(id) FROM range(20001)"
        )
    assert_rows(
        run_sql(session, f"SELECT * FROM {table}"), [(1, "a"), (2, "b"), (3, "c")]
    )

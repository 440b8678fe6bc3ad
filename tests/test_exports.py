"""Tests for exported files and external stores, read back without Spark where possible."""

from __future__ import annotations

import csv
import json
import uuid
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sluiceway.jobs import archives, exports
from sluiceway.session import clone_session
from sluiceway.sources import catalog, documents, formats, key_values, stores
from tests.comparing import assert_rows, list_data_files, read_table_rows


def read_lines_by_file(directory):
    return [
        (directory / name).read_bytes().decode().split("\n")[:-1]
        for name in list_data_files(directory)
    ]


def test_job_json_export_matches_client_format(setting):
    expected = []
    for row in {
        row["record_id"]: row for row in read_table_rows(setting[1], "job_records")
    }.values():
        since_epoch = row["start_time"] - datetime(1970, 1, 1)
        row["start_millis"] = since_epoch // timedelta(milliseconds=1)
        job = {
            key: row[c]
            for key, c in exports.JOB_JSON_KEYS.items()
            if row[c] is not None
        }
        output_columns = [
            "job_key",
            "job_status",
            "start_millis",
            "instruction",
            "result_data",
        ]
        expected.append(
            (sorted(job.items()), len(job), *[row[name] for name in output_columns])
        )
    lines = exports.job_json_lines(*setting).collect()
    assert_rows(
        [(sorted(json.loads(line).items()), *rest) for line, *rest in lines], expected
    )


def test_csv_export_is_readable_by_stdlib_parser(spark, awkward_dir, tmp_path):
    archives.job_log_csv(spark, awkward_dir, str(tmp_path / "out"))
    actual = []
    for name in list_data_files(tmp_path):
        with open(tmp_path / name, newline="", encoding="utf-8") as file:
            actual += [
                (row["instruction"],) for row in csv.DictReader(file, strict=True)
            ]
    instructions = [
        row["instruction"] for row in read_table_rows(awkward_dir, "job_records")
    ]
    assert_rows(actual, [("\\N" if text is None else text,) for text in instructions])


def test_xml_files_are_well_formed(spark, awkward_dir, tmp_path):
    archives.catalog_xml(spark, awkward_dir, str(tmp_path / "out"))
    roots = [
        ElementTree.parse(tmp_path / name).getroot()
        for name in list_data_files(tmp_path)
    ]
    assert_rows(
        [
            (root.tag, table.tag, int(table.get("id")))
            for root in roots
            for table in root
        ],
        [
            ("catalog", "table", t["table_id"])
            for t in read_table_rows(awkward_dir, "catalog_tables")
        ],
    )


@pytest.mark.parametrize(
    "file_format", [formats.PARQUET, formats.ORC], ids=["parquet", "orc"]
)
def test_read_merges_schemas_across_files(spark, tmp_path, file_format):
    for statement in ("SELECT 1 AS id, 'x' AS old", "SELECT 2 AS id, true AS new"):
        file_format.write(spark.sql(statement), str(tmp_path), mode="append")
    merged_df = file_format.read(spark, str(tmp_path), schema=None)
    assert_rows(merged_df.select("id", "old", "new"), [(1, "x", None), (2, None, True)])


def test_bulk_action_and_source_stay_paired_across_file_splits(spark, tmp_path):
    fake_action_prefix = '\n{"index":{"_index":'
    df = spark.range(0, 300, numPartitions=2).withColumn(
        "text", F.concat(F.lit(fake_action_prefix), "id")
    )
    documents.write_bulk(df, str(tmp_path / "out"), "things", "id")
    for lines in read_lines_by_file(tmp_path):
        for action, source in zip(lines[::2], lines[1::2], strict=True):
            doc_id = json.loads(source)["text"].removeprefix(fake_action_prefix)
            assert json.loads(action) == {"index": {"_index": "things", "_id": doc_id}}
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "997"}
    )
    actual_df = documents.read_bulk(
        small_split_session, str(tmp_path / "out"), "text string"
    )
    assert_rows(
        actual_df, [(str(n), "things", f"{fake_action_prefix}{n}") for n in range(300)]
    )


@pytest.mark.parametrize("fails", [False, True])
def test_writers_get_bounded_batches_and_are_always_closed(spark, tmp_path, fails):
    class RecordingWriter:
        def __init__(self):
            self.sizes = []

        def write(self, entries):
            self.sizes.append(len(entries))
            if fails:
                raise ConnectionError("store is down")

        def close(self):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(self.sizes))

    entries_df = key_values.to_entries(
        spark.range(0, 1200, numPartitions=1), F.lit("k"), ["id"]
    )
    if fails:
        with pytest.raises(PythonException, match="store is down"):
            key_values.publish(entries_df, RecordingWriter)
    else:
        key_values.publish(entries_df, RecordingWriter)
    (batch_sizes_file,) = tmp_path.iterdir()
    assert json.loads(batch_sizes_file.read_text()) == (
        [500] if fails else [500, 500, 200]
    )


def test_publishing_entries_is_idempotent(spark, small_dir, tmp_path):
    first_run_rows = exports.account_cache_entries(
        spark, small_dir, str(tmp_path)
    ).collect()
    assert_rows(
        exports.account_cache_entries(spark, small_dir, str(tmp_path)), first_run_rows
    )


def test_sync_copies_only_missing_rows_in_both_directions(spark, tmp_path):
    store = stores.ExternalStore("json", {"path": str(tmp_path)})
    table = f"{catalog.create_scratch_database(spark, 'test')}.numbers"
    catalog.create_table(spark.range(5), table)
    store.push(spark.range(3, 9))
    assert [store.sync(spark, table) for _ in range(2)] == [(3, 4), (0, 0)]
    for df in (spark.table(table), store.pull(spark, spark.table(table).schema)):
        assert_rows(df, [(n,) for n in range(9)])


def test_sync_rejects_mutable_stores(spark):
    for store in (
        stores.mongodb_collection("", "d", "c"),
        stores.elasticsearch_index([], "", ""),
    ):
        with pytest.raises(ValueError, match="can change"):
            store.sync(spark, "any_table")


def test_reading_malformed_entry_raises(spark, tmp_path):
    # Deliberately truncated JSON record.
    (tmp_path / "sent.json").write_text('{"store_key": "a", "field_na')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        key_values.read_published_entries(spark, str(tmp_path)).collect()


# The hosts and password are dummy values.
@pytest.mark.parametrize(
    "store",
    [
        stores.kafka_topic(["secret.example:9092"], "requests"),
        stores.mongodb_collection(
            "mongodb://user:secret@db.example", "gateway", "accounts"
        ),
        stores.elasticsearch_index(["secret.example"], "job_errors", "record_id"),
    ],
    ids=lambda store: store.source,
)
def test_store_repr_omits_connection_details(store):
    assert "secret" in str(store.options) and "secret" not in repr(store)

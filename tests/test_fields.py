"""Test column functions against hand-computed values and the standard library."""

from __future__ import annotations

import base64
import hashlib
import zlib
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sluiceway.functions import numbers, times, units, uris
from sluiceway.jobs import fields
from tests.comparing import assert_rows, read_table_rows


def assert_maps(spark, column_fn, data_type, cases):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"given {data_type}"
    )
    assert_rows(input_df.select("given", column_fn(F.col("given"))), cases.items())


def test_parses_sizes_and_durations_with_units(spark):
    sizes = {
        "2g": 2**31,
        " 768MB": 768 * 2**20,
        "-1k": -1024,
        "7": 7,
        "1.5g": None,
        "9000p": None,
    }
    assert_maps(spark, units.parse_bytes, "string", sizes)
    durations = {
        "10min": 600_000_000,
        "500ms": 500_000,
        "45": 45_000_000,
        "2 h": None,
        "": None,
    }
    assert_maps(spark, units.parse_micros, "string", durations)


def test_ceiling_division_is_exact(spark):
    cases = {0: 0, 1: 1, 4: 1, -1: 0, -5: -1, 2**63 - 1: 2**61}
    assert_maps(spark, lambda col: numbers.ceil_div(col, 4), "bigint", cases)


def test_time_functions_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1)
    seconds = {in_dst_gap: 1_710_037_800, before_epoch: -1, None: None}
    one_second = timedelta(seconds=1)
    assert_maps(
        spark,
        lambda col: times.period_number(col, one_second),
        "timestamp_ntz",
        seconds,
    )
    micros = {1_710_037_800_000_000: in_dst_gap, -999_999: before_epoch}
    assert_maps(spark, times.from_epoch_micros, "bigint", micros)


def test_parsed_host_excludes_userinfo_and_port(spark):
    hosts = {
        "s3://u@x@b:99/k": "b",
        "//[::1]:80": "[::1]",
        "h://a:123456": "a:123456",
        "/p": None,
    }
    assert_maps(spark, lambda uri: uris.parse_uri(uri)["host"], "string", hosts)


def test_digests_match_stdlib(setting):
    def apply_to_bytes(text, fn):
        return None if text is None else fn(text.encode())

    def make_hasher(algorithm):
        return lambda data: hashlib.new(algorithm, data).hexdigest()

    expected = [
        (
            row["request_id"],
            *[
                apply_to_bytes(row["instruction"], make_hasher(name))
                for name in ("md5", "sha1", "sha256")
            ],
            apply_to_bytes(row["instruction"], zlib.crc32),
            apply_to_bytes(
                row["variables_json"], lambda data: base64.b64encode(data).decode()
            ),
            apply_to_bytes(row["auth_token"], lambda data: data.hex().upper()),
        )
        for row in read_table_rows(setting[1], "instructions")
    ]
    assert_rows(fields.request_digests(*setting), expected)

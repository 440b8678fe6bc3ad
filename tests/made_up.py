"""Small test tables. All names, tokens, addresses and malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from sluiceway.sources.tables import SCHEMAS

# Cannot be represented exactly as a double.
BIG_ID = 2**60 + 1

TEXT_FRAGMENTS = [
    *" \t\n\r\x00\x01\x1f\x85\xa0\u2028\u3000\ufeff\uffff,;:'\"\\/=&<>()[]{}#%$_éİΣ词🙂",
    *[
        "a",
        "B",
        "12",
        "  ",
        "\r\n",
        '""',
        "\\N",
        "]]>",
        "&amp;",
        "<table>",
        "join",
        "OVERWRITE",
    ],
    *["${day}", "${x}"],
]

# The Unix epoch, the load cutoff, month boundaries, and New York's spring DST gap.
BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2024, 2, 10),
    datetime(2024, 2, 28, 23, 30),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 31, 23, 30),
]
ONE_MICROSECOND = timedelta(microseconds=1)

TEAMS = [None, "", " Billing ", "billing", "r&d/x=y", "数据组", "🙂illing"]
USERS = [
    None,
    "",
    "svc_x",
    "svcx",
    "Svc_y",
    "ann_b",
    "no-underscore-long",
    "_",
    "é_🙂",
    "straße",
]
ENGINES = ["h:1", "h:2", "h_x:3", "", "unlisted:9"]
LOCATIONS = [
    *[
        None,
        "",
        "/w/a.db/t",
        "w/.db/b.db",
        "a.db",
        "s3://u:p@x@b:99999/k.db?q=1#f",
        "x:",
        "//:80",
    ],
    *[
        "hdfs://h:123456/p",
        "hdfs://[::1]:80",
        "file:///a b/c.db\n",
        "?#",
        "h://a:1\n/d.db/e.db",
    ],
]
PARTITION_SPECS = [
    None,
    "",
    "/",
    "dt=1/dt=2",
    "dt=1/dt",
    "a=b=c//=/x",
    " dt =1/DT=2",
    "=",
    "z=词/dt=\n",
]
SETTING_KEYS = [
    *["run.queue", "Run.Queue", "", "é", "🙂", "\uff5e"],
    *["run.parallelism", "run.memory", "run.timeout", "out.targets"],
]
VALUES = [
    *[
        None,
        "",
        "  ",
        " 6 ",
        "+007",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "8.0",
        "1e2",
    ],
    *["\t5", "5\n", "٣", "TRUE", " false", "true\n", "yes", "0" * 30 + "7", "-"],
    *["16G", "1.5g", "-2kb", "10min", "9999999p", "3 m", "a,\t,b ,a"],
]
VARIABLES = [
    *[
        None,
        "",
        "[]",
        " [ ] ",
        "[1]",
        "[null]",
        "[{}]",
        "{}",
        "null",
        '[{"name":',
        "[] x",
    ],
    '[{"name":"day","value":"a"},{"name":"day","value":7},{"Name":"day"}]',
    '[{"value":"\\u00e9\\n"},{"name":"day","value":"z"}]',
]
MESSAGES = [
    *[
        None,
        b"",
        b"\xff{}",
        b"[]",
        b"{}",
        b'{"streamJobName":7}',
        b'{"streamJobName":"a"',
    ],
    b'{"streamJobName":"","batchId":null,"x":1.5}',
    b'{"streamJobName":"s","batchId":-3,"inputRows":9007199254740993,"x":2}',
    b'{"streamJobName":"s","batchId":"3","y":[1],"z":null}',
]


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all gateway tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows.get(name, []), to_arrow_schema(DataType.fromDDL(ddl))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def random_text(
    rng: random.Random, fragments: list[str] = TEXT_FRAGMENTS, most: int = 8
) -> str:
    return "".join(rng.choices(fragments, k=rng.randint(0, most)))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows with nulls, ties, duplicates, boundary timestamps, special characters and hot keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def random_timestamp():
        offset = timedelta(minutes=10) * rng.randint(0, 8)
        return (
            choice(BOUNDARY_TIMESTAMPS)
            + offset
            + ONE_MICROSECOND * choice([0, 0, 0, -1, 1, 123_456])
        )

    def add_random_delay(start):
        hours = choice([0, 0, 0.5, 1, 1, 24, 168, -1])
        return start + timedelta(hours=hours) + ONE_MICROSECOND * choice([0, 0, 1])

    def random_nullable_text():
        return choice([None, random_text(rng), random_text(rng), random_text(rng)])

    def random_decimal(scale):
        unscaled = choice([0, -50, 5, 15, -25, rng.randint(-(10**6), 10**9)])
        return choice(
            [None, Decimal(unscaled).scaleb(-scale), Decimal(unscaled).scaleb(-scale)]
        )

    def random_size():
        return choice([None, 0, 1, -5, 2**20, 2**20 + 1, 2**40, rng.randint(0, 2**28)])

    def random_array(make_item):
        return choice(
            [
                None,
                [],
                *[[make_item() for _ in range(rng.randint(1, n))] for n in (2, 5, 40)],
            ]
        )

    def make_table(name, count, make_row, with_duplicates=False):
        columns = DataType.fromDDL(SCHEMAS[name]).names
        rows = [dict(zip(columns, make_row(n), strict=True)) for n in range(count)]
        rows += [
            skewed_choice(rows) for _ in range(count // 3 if with_duplicates else 0)
        ]
        rng.shuffle(rows)
        return name, rows

    job_keys = [f"{skewed_choice(ENGINES)}_{n}" for n in range(40)] + [
        "",
        "plain",
        "H:1_1",
    ]
    account_ids = [BIG_ID + n for n in range(14)] + [-1, 0]
    table_ids = [BIG_ID + n for n in range(30)] + [-7, 0]

    def make_request(n):
        mode = skewed_choice(["sql", "code", "SQL", " sql", "", None, "a/b=c%"])
        token = skewed_choice(["made-up-1", "made-up-2", "MADE-UP-1", "", None])
        key = skewed_choice([*job_keys, None, None, None])
        return (
            BIG_ID + n,
            random_timestamp(),
            skewed_choice(ENGINES),
            mode,
            random_nullable_text(),
            choice(VARIABLES),
            token,
            key,
        )

    def make_job_record(n):
        start = random_timestamp()
        emitted_at = add_random_delay(start)
        return (
            *(
                BIG_ID + n,
                emitted_at,
                add_random_delay(emitted_at),
                skewed_choice(job_keys),
                skewed_choice(USERS),
            ),
            choice(["sql", "code"]),
            *(
                random_nullable_text(),
                choice(VARIABLES),
                start,
                choice([-3, 0, 59, 60, 60, 61, 7200, 7201, 10**6]),
            ),
            *(
                skewed_choice(["FINISH", "ERROR", "RUNNING", "finish"]),
                choice([True, False]),
            ),
            *(
                choice(["error", "pre", "Error"]),
                random_nullable_text(),
                choice([None, "", "/r/1", "/r/2"]),
                random_nullable_text(),
            ),
        )

    def make_table_access(n):
        accessed_at = random_timestamp()
        cpu = choice([None, math.nan, math.inf, -math.inf, -0.0, 0.0, 0.1, -2.5])
        return (
            *(
                BIG_ID + n,
                choice([None, *[accessed_at] * 9]),
                add_random_delay(accessed_at),
                skewed_choice([*job_keys, None]),
            ),
            *(
                skewed_choice([*account_ids, None, 99]),
                skewed_choice([1, 2, 3, 9]),
                skewed_choice([*table_ids, None, 99]),
            ),
            *(
                choice(["read", "read", "write", "write", "READ", ""]),
                choice(PARTITION_SPECS),
            ),
            choice([None, -1, -9, 0, 1, 2, 3, 10**10]),
            *(random_size(), choice([cpu, rng.random()]), random_decimal(4)),
        )

    def make_column():
        entry = {
            "col_name": random_nullable_text(),
            "col_type": choice([None, "", "int", "Int ", "é"]),
        }
        return choice([None, *[entry] * 4])

    def make_catalog_entry(n):
        names = choice(["db", "DB", "", "词"]), random_text(rng)
        owner = skewed_choice([*account_ids, None, 99])
        arrays = (random_array(make_column), random_array(random_size))
        location = LOCATIONS[n % len(LOCATIONS)]
        return (
            table_ids[n],
            *names,
            owner,
            "orc",
            location,
            random_timestamp(),
            *arrays,
            random_nullable_text(),
        )

    def make_account_change(n):
        changed_at = random_timestamp()
        operation = choice(["insert", "update", "update", "delete", "DELETE"])
        account_id = skewed_choice([*account_ids[:10], 99])
        return (
            BIG_ID + n,
            account_id,
            operation,
            changed_at,
            add_random_delay(changed_at),
            skewed_choice(TEAMS),
            random_decimal(2),
        )

    def make_account(n):
        created_at = choice(
            [
                datetime(2023, 1, 1),
                datetime(2023, 1, 1) - ONE_MICROSECOND,
                random_timestamp(),
            ]
        )
        return (
            account_ids[n],
            choice(USERS[1:]),
            None,
            choice(TEAMS),
            random_decimal(2),
            created_at,
        )

    def make_topic_record(n):
        topic = skewed_choice(["stream_progress", "other"])
        key = skewed_choice([b"k", b"K", b"", b"\xff", None])
        return (
            topic,
            skewed_choice([0, 1]),
            BIG_ID + n + n // 7 * 3,
            random_timestamp(),
            key,
            choice(MESSAGES),
        )

    def make_job_setting(n):
        key = choice(SETTING_KEYS)
        return BIG_ID + n, skewed_choice(job_keys), key, VALUES[n % len(VALUES)]

    def make_usage_line(n):
        return n, "u.csv", f"2024-02-29,{random_text(rng, most=2)},1,,x"

    def make_engine(n):
        return n + 1, ENGINES[n % 4], choice([None, "", "x"]), choice([None, 1, 50])

    return dict(
        [
            make_table(
                "text_files", 60, lambda n: (n - 3, f"f{n}", random_text(rng, most=n))
            ),
            make_table("instructions", 150, make_request),
            make_table("job_records", 240, make_job_record, with_duplicates=True),
            make_table("job_settings", 600, make_job_setting),
            make_table("engines", 5, make_engine),
            make_table("topic_records", 120, make_topic_record, with_duplicates=True),
            make_table("accounts", len(account_ids), make_account),
            make_table(
                "account_changes", 90, make_account_change, with_duplicates=True
            ),
            make_table("catalog_tables", len(table_ids), make_catalog_entry),
            make_table("table_accesses", 400, make_table_access, with_duplicates=True),
            make_table("usage_lines", 60, make_usage_line),
        ]
    )

"""Compare the JSON jobs with Python's parser on synthetic and deliberately corrupted documents."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest

from sluiceway.functions import strict_json
from sluiceway.jobs import fields, ingest, streams
from sluiceway.sources.tables import read_table
from tests.comparing import assert_rows

MALFORMED = object()
SEED_DOCUMENTS = [
    '[{"name":"day","value":"a\\"\\\\"},{"name":"x","name":"day","value":{"k":1,"k":2}}]',
    '[{"name":"\\u0064ay","\\u0076alue":"\\ud83d\\ude42$1"}, {"name":1e2,"value":"[1]"}]',
    '{"streamJobName":"a","batchId":9223372036854775807,"inputRows":-0,"x":[true,null]}',
    '{"streamJobName":1,"streamJobName":"$","batchId":1.0,"batchId":2,"":false}',
    '{"streamJobName":"a","inputRows":9223372036854775808,"X":1e999,"x":{}}',
    '{"streamjobname":"a","batchId":1E2,"x":"1","y":-1.50}',
]
EDGE_CASE_DOCUMENTS = [
    *[
        "[1,]",
        "[NaN]",
        "['a']",
        "[01]",
        "[1] [2]",
        '[],"end"',
        '[],"end"]',
        "[]]",
        '["a\tb"]',
    ],
    *[
        "\ufeff[]",
        "\x0c[]",
        "\r\n[\t]\n",
        "[/**/]",
        '"[]"',
        '["{}"]',
        "[[]]",
        '["\\x"]',
        "[+1]",
    ],
    '[{"name":"day","value":"' + "\\n" * 20_000 + '"}]',
]


def strict_loads(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return MALFORMED


def is_int64(value):
    return type(value) is int and -(2**63) <= value < 2**63


def to_utf8_text(value):
    """Replace unpaired surrogates, which UTF-8 cannot encode, with "?". Return None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)

    def corrupt(text):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"\"\\,:[]{} 0.e-'\n"])
        return text[:position] + inserted + text[position + rng.randint(0, 2) :]

    return [
        *SEED_DOCUMENTS,
        *EDGE_CASE_DOCUMENTS,
        *[corrupt(rng.choice(SEED_DOCUMENTS)) for _ in range(3000)],
    ]


@pytest.fixture
def data_dir(tables, texts):
    base_request = {"command_mode": "sql", "instruction": "x"}
    base_message = {"partition_no": 0, "logged_at": datetime(2024, 2, 1)}
    return tables(
        instructions=[
            {**base_request, "request_id": n, "variables_json": text}
            for n, text in enumerate(texts)
        ],
        topic_records=[
            {
                **base_message,
                "topic": str(n),
                "msg_offset": n,
                "msg_value": text.encode(),
            }
            for n, text in enumerate(texts)
        ],
    )


def test_intake_accepts_only_valid_json_arrays(spark, data_dir, texts):
    lengths = [
        len(v) if isinstance(v, list) else None for v in map(strict_loads, texts)
    ]
    expected = [
        (n, "bad_variables" if length is None else "accepted", length)
        for n, length in enumerate(lengths)
    ]
    stored_df = ingest.request_intake(spark, data_dir)
    assert_rows(stored_df.select("request_id", "verdict", "variable_count"), expected)


def test_variables_are_parsed_only_from_arrays_of_objects(spark, data_dir, texts):
    def get_expected_fields(value):
        if not isinstance(value, list) or not all(
            isinstance(item, dict) for item in value
        ):
            return None, None, None, None
        names, values = (
            [to_utf8_text(item.get(key)) for item in value] for key in ("name", "value")
        )
        return (
            len(value),
            names,
            next(iter(values), None),
            dict(zip(names, values)).get("day"),
        )

    expected = [
        (n, *get_expected_fields(strict_loads(text))) for n, text in enumerate(texts)
    ]
    assert_rows(fields.request_variables(spark, data_dir), expected)


def test_messages_are_validated_against_schema(spark, data_dir, texts):
    def get_expected_fields(value):
        if isinstance(value, dict) and isinstance(value.get("streamJobName"), str):
            numbers = value.get("batchId"), value.get("inputRows")
            if all(number is None or is_int64(number) for number in numbers):
                return "ok", value["streamJobName"], *numbers
        return "bad", None, None, None

    validation = streams.validate_progress_messages(
        read_table(spark, data_dir, "topic_records")
    )
    expected = [
        (0, n, *get_expected_fields(strict_loads(text))) for n, text in enumerate(texts)
    ]
    assert_rows(validation.rows.select(*validation.accepted), expected)


def test_field_types_are_inferred_from_literals(spark, data_dir, texts):
    type_names = {
        bool: "boolean",
        int: "number",
        float: "number",
        list: "array",
        dict: "object",
    }
    expected = [
        (
            str(n),
            key,
            "integer" if is_int64(value) else type_names.get(type(value), "string"),
        )
        for n, parsed in enumerate(map(strict_loads, texts))
        if isinstance(parsed, dict)
        for key, value in parsed.items()
    ]
    assert_rows(ingest.topic_fields(spark, data_dir), expected)


def test_documents_exceeding_parser_limits_are_treated_as_malformed(spark):
    def build_documents(depth, digits, key_length):
        return [
            "[" * depth + "]" * depth,
            f"[{'1' * digits}]",
            f'{{"{"n" * key_length}": 1}}',
        ]

    within_limits = build_documents(999, 1000, 49_999)
    over_limits = build_documents(1000, 1001, 50_000)
    df = spark.createDataFrame(
        [(text,) for text in within_limits + over_limits], "text string"
    )
    parsed_df = df.select("text", strict_json.parse(df.text).isNotNull())
    assert_rows(
        parsed_df,
        [(text, text in within_limits) for text in within_limits + over_limits],
    )

"""Compare the resolution of references between settings with a simple recursive resolver."""

from __future__ import annotations

import random
import re

import pytest

from sluiceway.jobs.operations import resolved_settings
from sluiceway.operators.templates import MAX_SETTINGS_PER_TASK, resolve_references
from tests.comparing import assert_rows, read_table_rows
from tests.made_up import random_text

EXTERNAL_VARIABLES = {"env:ZONE": "north"}


def resolve_recursively(settings):
    cache = {}

    def resolve(scope, key):
        if (scope, key) in cache:
            return cache[scope, key]
        if (template := settings.get((scope, key))) is None:
            return "unset", None
        cache[scope, key] = "circular", None
        rendered, offset, status = "", 0, "resolved"
        for match in re.finditer(r"\$\{(\w+:)?\S+?\}", template, re.ASCII):
            name = match[0][2:-1]
            ref_status, value = (
                ("resolved", EXTERNAL_VARIABLES.get(name))
                if match[1]
                else resolve(scope, name)
            )
            if ref_status == "circular":
                return cache[scope, key]
            status = "partial" if ref_status == "partial" or value is None else status
            rendered += template[offset : match.start()] + (
                match[0] if value is None else value
            )
            offset = match.end()
        cache[scope, key] = status, rendered + template[offset:]
        return cache[scope, key]

    return [(*scoped_key, *resolve(*scoped_key)) for scoped_key in settings]


def test_resolved_settings_match_recursive_resolver(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "setting_templates"),
        key=lambda row: row["setting_id"],
    )
    settings = {
        (row["job_key"], row["setting_key"]): row["setting_value"] for row in rows
    }
    assert_rows(resolved_settings(spark, medium_dir), resolve_recursively(settings))


def test_resolve_references_reports_each_status(spark):
    cases = {
        "dollar": ("$", "resolved", "$"),
        "assembled": ("${dollar}{dollar}\\1", "resolved", "${dollar}\\1"),
        "zone": ("${env:ZONE}/${dollar}", "resolved", "north/$"),
        "env:HOME": ("${ZONE}", "partial", "${ZONE}"),
        "home": ("${env:HOME}${ none}", "partial", "${env:HOME}${ none}"),
        "none": (None, "unset", None),
        "deep": ("${home}${none}", "partial", "${env:HOME}${ none}${none}"),
        "self": ("${self}", "circular", None),
        "into": ("${none}${self}", "circular", None),
    }
    rows = [("job", key, case[0]) for key, case in cases.items()]
    settings_df = spark.createDataFrame(rows, "scope string, key string, value string")
    expected = [("job", key, *case[1:]) for key, case in cases.items()]
    assert_rows(resolve_references(settings_df, EXTERNAL_VARIABLES), expected)


@pytest.mark.parametrize("task_settings", [MAX_SETTINGS_PER_TASK, 150])
def test_scope_exceeding_task_limit_matches_recursive_resolver(spark, task_settings):
    rng = random.Random(1)
    keys = [*(f"k{n}" for n in range(200)), "env:ZONE", "env:", "é"]
    fragments = [
        *(f"${{{key}}}" for key in keys),
        *["x", " ", "${", "}", "${absent}"] * 10,
    ]
    settings = {
        (scope, key): rng.choice([None, *[random_text(rng, fragments, 3)] * 9])
        for scope, size in [("large", len(keys)), ("small", 50)]
        for key in keys[:size]
    }
    settings |= {("large", f"chain{n}"): f"${{chain{n + 1}}}." for n in range(140)}
    rows = [(*scoped_key, value) for scoped_key, value in settings.items()]
    settings_df = spark.createDataFrame(rows, "scope string, key string, value string")
    assert_rows(
        resolve_references(settings_df, EXTERNAL_VARIABLES, task_settings),
        resolve_recursively(settings),
    )

"""Test CSV and XML ingestion against Python reference parsers. Malformed inputs are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from sluiceway.jobs import fields, ingest
from sluiceway.sources.catalog import create_scratch_database
from tests.comparing import assert_rows, list_data_files, read_table_rows
from tests.made_up import random_text

HEADER = "usage_day,user_name,job_count,amount,note"
DATE_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "1582-10-10",
    "2024-2-3",
    " 2024-02-03",
]
FIELD_PARSERS = [
    (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    (r".*", str),
    (r"\d{1,9}", int),
    (r"-?\d{1,10}(\.\d\d?)?", Decimal),
    (r".*", str),
]
XML_DOCUMENTS = [
    None,
    "",
    "<configuration/>",
    "<other><property><name>run.queue</name><value>x</value></property></other>",
    "<configuration><property><name>a</name></property><property>",
    "<configuration/><configuration/>",
    "<configuration>a & b</configuration>",
    """<?xml version="1.0" encoding="ISO-8859-1"?><configuration>
       <!-- <property><name>run.queue</name><value>hidden</value></property> -->
       <property locked="TRUE"/><group><property locked="true"/></group>
       <property locked="true"><name>x</name><name>run.<!-- -->queue</name>
           <value>\t&lt;é<![CDATA[&]]>\xa0</value><value>second</value>
           <origin> a </origin><origin/><origin>a</origin></property>
       <property><name> run.queue</name><value>pad<b>ded</b></value></property></configuration>""",
]


def split_csv(line):
    """Parse an RFC 4180 line character by character. Raise ValueError on malformed quoting."""
    values, state = [""], "start"
    for char in line:
        if char in "\r\n":
            raise ValueError(line)
        if state == "quoted":
            state = "closed" if char == '"' else state
            values[-1] += char.replace('"', "")
        elif char == ",":
            values, state = [*values, ""], "start"
        elif char == '"' and state != "bare":
            values[-1], state = values[-1] + '"' * (state == "closed"), "quoted"
        elif char == '"' or state == "closed":
            raise ValueError(line)
        else:
            values[-1], state = values[-1] + char, "bare"
    if state == "quoted":
        raise ValueError(line)
    return values


def usage_row(line):
    def parse_field(text, field_spec):
        if text in ("", "\\N"):
            return None
        if not re.fullmatch(field_spec[0], text, re.ASCII):
            raise ValueError(text)
        return field_spec[1](text)

    try:
        return (
            "ok",
            *[
                parse_field(*pair)
                for pair in zip(split_csv(line), FIELD_PARSERS, strict=True)
            ],
            None,
        )
    except ValueError:
        return "bad", *[None] * 5, line


def usage_lines(lines):
    return [
        {"line_id": n, "file_name": "u.csv", "line_text": t}
        for n, t in enumerate(lines)
    ]


def test_usage_lines_are_parsed_or_quarantined(spark, tables):
    rng = random.Random(3)

    def generate_field(*candidates):
        text = rng.choice([*[candidates[0]] * 8, *candidates, "", "\\N"])
        return rng.choice([text, '"' + text.replace('"', '""') + '"'])

    def generate_line():
        values = [
            generate_field(*DATE_STRINGS),
            generate_field(random_text(rng, most=3)),
            generate_field("007", "999999999", "1000000000", "-1", "1.0", "٣"),
            generate_field(
                "-0.5", "9999999999.99", "1.", ".5", "1.234", "+1", "1e2", "1,0", "-0"
            ),
            generate_field(random_text(rng, ['"', "\\", ",", " ", "\x00", "N"], 4)),
        ]
        return ",".join(rng.choice([*[values] * 10, values[1:], [*values, ""]]))

    lines = [generate_line() for _ in range(4000)]
    ingested_df = ingest.usage_ingest(
        spark, tables(usage_lines=usage_lines([*lines, "", HEADER]))
    )
    assert_rows(ingested_df, map(usage_row, lines))


def test_strict_mode_fails_on_malformed_line_and_writes_nothing(
    spark, tables, tmp_path
):
    valid_lines = [HEADER, "2024-02-01,ann,1,2.5,"]
    valid_dir = tables(usage_lines=usage_lines(valid_lines))
    assert ingest.usage_ingest(spark, valid_dir, strict=True).count() == 1
    malformed_dir = tables(usage_lines=usage_lines([*valid_lines, "too,short"]))
    with pytest.raises(Exception, match="bad line 2 in u.csv"):
        ingest.usage_ingest(
            spark, malformed_dir, strict=True, output=str(tmp_path / "out")
        )
    assert not list_data_files(tmp_path)


def test_rejected_requests_are_quarantined_unchanged_and_not_loaded(
    spark, awkward_dir, tmp_path
):
    database = create_scratch_database(spark, "intake")
    ingest.request_intake(spark, awkward_dir, str(tmp_path / "out"), database)
    accepted_ids = {
        row.request_id for row in spark.table(f"{database}.accepted_requests").collect()
    }
    requests = read_table_rows(awkward_dir, "instructions")
    rejected_rows = [
        request for request in requests if request["request_id"] not in accepted_ids
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "route=quarantine"))
    assert accepted_ids
    assert_rows(
        quarantine_df.select(*rejected_rows[0]), [row.values() for row in rejected_rows]
    )


def parse_xml_root(text):
    try:
        return minidom.parseString(text or "").documentElement
    except ExpatError:
        return None


def children(node, tag):
    return [child for child in node.childNodes if child.nodeName == tag]


def content(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(content, node.childNodes))


def texts(node, tag):
    return [
        content(child).strip(" \t\r\n") or None for child in children(node, tag)
    ] or [None]


@pytest.fixture(params=["supplied", "awkward"])
def documents(request, medium_dir, tables):
    rows = [{"config_id": n, "xml_text": text} for n, text in enumerate(XML_DOCUMENTS)]
    data_dir = (
        medium_dir if request.param == "supplied" else tables(config_documents=rows)
    )
    config_rows = read_table_rows(data_dir, "config_documents")
    return data_dir, {
        row["config_id"]: parse_xml_root(row["xml_text"]) for row in config_rows
    }


def test_settings_files_are_parsed_into_property_rows(spark, documents):
    data_dir, roots = documents
    expected = []
    for config_id, root in roots.items():
        if root is None or root.tagName != "configuration":
            expected.append((config_id, 0, "bad", None, None, None, None))
            continue
        for position, prop in enumerate(children(root, "property"), 1):
            name = texts(prop, "name")[0]
            value = texts(prop, "value")[0]
            is_locked, origins = prop.getAttribute("locked") == "true", texts(
                prop, "origin"
            )
            origins = [origin for origin in origins if origin]
            expected.append(
                (config_id, position, "ok", name, value, is_locked, origins)
            )
    assert_rows(ingest.settings_file_ingest(spark, data_dir), expected)


def test_xml_parsing_ignores_namespaces_and_allows_undeclared_prefixes(spark, tables):
    queue_property = "<property><name>run.queue</name><value>q</value></property>"
    opening_tags = [
        '<configuration xmlns="urn:x">',
        '<configuration xsi:a="b"><xi:include/>',
    ]
    xml_texts = [
        f"{opening_tag}{queue_property}</configuration>" for opening_tag in opening_tags
    ]
    rows = [{"config_id": n, "xml_text": text} for n, text in enumerate(xml_texts)]
    data_dir = tables(config_documents=rows)
    properties = [(n, 1, "ok", "run.queue", "q", False, []) for n in (0, 1)]
    assert_rows(ingest.settings_file_ingest(spark, data_dir), properties)
    assert_rows(
        fields.settings_file_facts(spark, data_dir),
        [(n, True, 1, 0, "q") for n in (0, 1)],
    )


def test_xml_with_external_entity_is_quarantined_unchanged(spark, tables, tmp_path):
    (tmp_path / "other.xml").write_text("<property/>")
    entity = f'<!ENTITY e SYSTEM "{(tmp_path / "other.xml").as_uri()}">'
    xml_text = f"<!DOCTYPE configuration [{entity}]><configuration>&e;</configuration>"
    data_dir = tables(config_documents=[{"config_id": 1, "xml_text": xml_text}])
    ingested_df = ingest.settings_file_ingest(spark, data_dir, str(tmp_path / "out"))
    assert_rows(ingested_df.select("outcome"), [("bad",)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/route=quarantine")
    assert_rows(quarantine_df.select("xml_text"), [(xml_text,)])


def test_settings_file_path_lookups_match_minidom(spark, documents):
    def get_expected_facts(root):
        if root is None:
            return False, None, None, None
        props = children(root, "property") if root.tagName == "configuration" else []
        queue_props = [
            p for p in props if "run.queue" in map(content, children(p, "name"))
        ]
        locked_count = sum(prop.getAttribute("locked") == "true" for prop in props)
        return (
            True,
            len(props),
            locked_count,
            texts(queue_props[-1], "value")[0] if queue_props else None,
        )

    data_dir, roots = documents
    expected = [
        (config_id, *get_expected_facts(root)) for config_id, root in roots.items()
    ]
    assert_rows(fields.settings_file_facts(spark, data_dir), expected)

"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sluiceway.llm.queries import URL_RULES, url_verdicts
from sluiceway.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.comparing import assert_rows, get_query_plan, collect_rows, read_table_rows


def pages(spark, rows):
    indexed_rows = [
        (page_id, url, is_bad) for page_id, (url, is_bad) in enumerate(rows)
    ]
    clashing_columns = dict.fromkeys(["host", "path", "shape", "verdict"], F.lit(1))
    df = spark.createDataFrame(indexed_rows, "page_id long, url string, bad boolean")
    return df.withColumns(clashing_columns)


def expected_rule_match(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda r: (len(r.host + r.path), r.verdict), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def test_longest_rule_takes_precedence_and_default_is_allow_without_labels(spark):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "x://org",
            "x://org/",
            "x://borg/",
            "x://org?/",
        ],
        *[
            "HTTP://A.EXAMPLE.ORG/es/1#x",
            "x://example.org/ES/",
            "x://example.org/en/19?a=/es/",
        ],
        *["x://anexample.org/es/", "x://É.com/de/\n1", "x://u@a.com:80/fr/"],
        "a?b=x://c.com/fr/y://z",
        *["x://a.net/b/c", "x://a.net/b/c", "x://deep.net" + "/a" * 3000],
    ]
    rules = [*URL_RULES, Rule(ALLOW, "a.net", "/"), Rule(BLOCK, "net", "/b/")]
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in urls]), F.col("bad"), rules
    )
    expected = [(n, *expected_rule_match(url, rules)) for n, url in enumerate(urls)]
    expected = [(*row[:4], row[4] or ALLOW) for row in expected]
    assert_rows(classified_df.drop("template", "purity"), expected)


def test_templates_generalise_merge_and_propagate_labels_to_unlabelled_pages(strained):
    def make_slug(n):
        return "".join(chr(ord("g") + int(digit)) for digit in str(n))

    rows = [(f"x://a.net/tag/{make_slug(n)}/page/{n}", True) for n in range(40)]
    rows += [(f"x://a.net/en/{n}.html", n == 0) for n in range(30)]
    rows += [(f"x://a.net/fr/{n}.html", n == 0) for n in range(20)]
    rows += [(f"x://b.net/tag/{make_slug(n)}/page/{n}", False) for n in range(10)]
    rows += [(f"x://b.net/file/{n:032x}", True if n == 0 else None) for n in range(5)]
    expected_by_url = {
        "x://a.net/tag/unseen/page/7": ("/tag/*/page/{n}", BLOCK),
        "x://a.net/fr/777.html": ("/{en|...}/{n}.html", ALLOW),
        "x://a.net/en/777.html": ("/{en|...}/{n}.html", ALLOW),
        "x://b.net/tag/unseen/page/7": ("/tag/*/page/{n}", ALLOW),
        f"x://b.net/file/{'ab' * 16}": ("/file/{id}", ALLOW),
    }
    classified_df = classify_urls(
        pages(strained, [(url, None) for url in expected_by_url] + rows), F.col("bad")
    )
    actual = sorted(
        collect_rows(classified_df.select("page_id", "template", "verdict", "purity"))
    )
    assert len(actual) == len(expected_by_url) + len(rows)
    assert [row[1:3] for row in actual[: len(expected_by_url)]] == list(
        expected_by_url.values()
    )
    host_prior = (42 + 4 * 43 / (101 + 4)) / (90 + 4)
    assert actual[0][3] == pytest.approx((40 + 4 * host_prior) / (40 + 4))
    assert actual[1][3] == pytest.approx((2 + 4 * host_prior) / (50 + 4))


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(classify_urls(pages(spark, []), F.col("bad")))


def test_classifies_all_pages_without_python_udfs(spark, medium_dir):
    result_df = url_verdicts(spark, medium_dir)
    input_pages = read_table_rows(medium_dir, "pages")
    expected = {
        page["page_id"]: expected_rule_match(page["url"], URL_RULES)
        for page in input_pages
    }
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    assert_rows(
        result_df.select("page_id", "host", "path", "rule", rule_verdict),
        [(page_id, *fields) for page_id, fields in expected.items()],
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))

"""Allow or block URLs using manual rules and a per-host tree of path templates.

Each host's paths form a tree with one level per segment, from which templates are derived:

1. Variable segments become wildcards: ``{n}`` for digits, ``{id}`` for long hex ids, and ``*`` for
   a segment that is rare at its depth, such as an article slug.
2. Sibling branches are split into two groups: mostly good, and the rest. Within each group,
   branches whose bad-page rate does not differ significantly from that of the branch with the most
   labels are merged with it, as in ``/{en|...}/{n}``, and their labels are pooled.
3. A template is blocked if its purity, the smoothed bad-page rate among its labelled pages, is
   high. The rate is smoothed towards the host rate, which is smoothed towards the global rate.

The implementation uses only DataFrame functions. Pages are pre-aggregated to counts per path
shape, and every join that a large host could skew splits its hot keys.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.operators.joins import skew_join
from sluiceway.session import cut_and_measure, cut_lineage

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
HEX_ID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}+"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building and classifying path templates.

    A segment that occurs on fewer than ``min_pages`` pages becomes a wildcard. Two branches merge
    if each has at least ``min_labels`` labelled pages and their bad-page rates are within ``max_z``
    standard errors. ``prior_labels`` is the pseudo-count given to the prior, and a template with a
    purity of at least ``min_purity`` is blocked.
    """

    min_pages: int = 3
    min_labels: int = 3
    max_z: float = 1.96
    prior_labels: float = 4.0
    min_purity: float = 0.75


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``url`` by its longest matching rule, falling back to its path template.

    ``is_bad`` is the page label, or null for an unlabelled page. Returns ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``template`` and ``purity``. A URL that is null or has no
    ``://`` gets an empty host and path. Block rules take precedence over allow rules of equal
    length. Duplicate rows are counted separately. If there are no labels, no template is blocked.
    """
    host, path = parse_host_and_path(F.col("url"))
    shape = F.regexp_replace(F.regexp_replace("path", HEX_ID, "{id}"), "[0-9]+", "{n}")
    parsed_urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), is_bad.alias("is_bad")
    )
    normalized_urls = cut_lineage(parsed_urls.withColumn("shape", shape))
    shape_counts, metrics = cut_and_measure(
        normalized_urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        .withColumn("leaf", F.monotonically_increasing_id()),
        share=F.try_divide(F.sum("bad"), F.sum("labelled") + settings.prior_labels),
    )
    leaves = cut_lineage(
        shape_counts.join(_build_templates(shape_counts, settings), "leaf")
    )
    scored_shapes = _with_purity(leaves, metrics["share"] or 0.0, settings.prior_labels)
    rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return skew_join(
        normalized_urls, cut_lineage(scored_shapes), ["host", "shape"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path of a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. Only its ASCII letters
    are lowercased.
    """
    host, path = (
        F.regexp_extract(F.ifnull(url, F.lit("")), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
    )
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _sum_labels() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("labelled", "bad")]


def _build_templates(shape_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` for each ``leaf``, processing all levels at once at any path depth."""
    segment_keys = ["host", "depth", "segment"]
    exploded_path = F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    segments = shape_counts.select(
        "leaf", "host", "pages", "labelled", "bad", exploded_path
    )
    frequency_flags = segments.groupBy(*segment_keys).agg(
        (F.sum("pages") >= settings.min_pages).alias("common")
    )
    is_literal = F.col("common") | (F.col("segment") == "")
    generalized_segments = skew_join(
        segments, frequency_flags.filter("common"), segment_keys, "left"
    ).withColumn("segment", F.when(is_literal, F.col("segment")).otherwise("*"))
    # A node's id is the XOR of the segment hashes on its path from the root.
    segment_hash = F.xxhash64(*segment_keys)
    node_id = F.bit_xor(segment_hash).over(Window.partitionBy("leaf").orderBy("depth"))
    tree = cut_lineage(
        generalized_segments.withColumns(
            {"node": node_id, "parent": node_id.bitwiseXOR(segment_hash)}
        )
    )
    merged_tree = skew_join(
        tree, _merge_sibling_branches(tree, settings), ["node"], "left"
    )
    path_segments = F.collect_list(
        F.struct("depth", F.coalesce("merged", "segment").alias("segment"))
    )
    template = F.array_join(F.sort_array(path_segments).segment, "/")
    return merged_tree.groupBy("leaf").agg(template.alias("template"))


def _merge_sibling_branches(tree: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each ``node`` that merges with a sibling, with their shared ``merged`` segment."""
    branches = cut_lineage(
        tree.filter(F.col("depth") > 0)
        .groupBy("parent", "node", "segment")
        .agg(*_sum_labels())
        .filter(F.col("labelled") >= max(settings.min_labels, 1))
        .withColumn("mostly_good", 2 * F.col("bad") < F.col("labelled"))
    )
    reference_branch = F.max(F.struct("labelled", "segment", "bad", "node")).alias(
        "best"
    )
    sibling_keys = ["parent", "mostly_good"]
    branch_pairs = skew_join(
        branches,
        branches.groupBy(*sibling_keys).agg(reference_branch),
        sibling_keys,
        "left",
    )
    (n, n_bad), (ref_n, ref_n_bad) = (
        (F.col(f"{prefix}labelled"), F.col(f"{prefix}bad")) for prefix in ("", "best.")
    )
    pooled_rate = (n_bad + ref_n_bad) / (n + ref_n)
    standard_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / ref_n))
    is_similar = F.abs(n_bad / n - ref_n_bad / ref_n) <= settings.max_z * standard_error
    pair_nodes = F.explode(F.array("node", "best.node")).alias("node")
    merged_segment = F.concat(F.lit("{"), "best.segment", F.lit("|...}")).alias(
        "merged"
    )
    similar_pairs = branch_pairs.filter(
        is_similar & (F.col("node") != F.col("best.node"))
    )
    return cut_lineage(similar_pairs.select(pair_nodes, merged_segment).distinct())


def _with_purity(
    leaves: DataFrame, global_bad_rate: float, prior_labels: float
) -> DataFrame:
    def smooth_bad_rate(prior: Column | float) -> Column:
        return F.try_divide(
            F.col("bad") + prior_labels * prior, F.col("labelled") + prior_labels
        )

    template_counts = cut_lineage(
        leaves.groupBy("host", "template").agg(*_sum_labels())
    )
    host_counts = template_counts.groupBy("host").agg(*_sum_labels())
    host_priors = host_counts.select(
        "host", smooth_bad_rate(global_bad_rate).alias("prior")
    )
    shape_templates = leaves.select("host", "shape", "template")
    shapes_with_counts = skew_join(
        shape_templates, template_counts, ["host", "template"], "left"
    )
    return skew_join(
        shapes_with_counts, host_priors, ["host"], "left", sample_from=shape_templates
    ).select(
        "host", "shape", "template", smooth_bad_rate(F.col("prior")).alias("purity")
    )

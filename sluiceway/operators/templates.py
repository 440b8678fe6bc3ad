"""Resolve ``${name}`` references between settings in the same scope, such as a job.

A small scope is resolved by one task in a single pass. A large scope is partitioned into regions of
its reference graph. Each task resolves what it can in its region, and the results are joined to
dependent settings until an iteration makes no progress. Any remaining settings are circular.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.graphs import iter_coarsened_regions
from sluiceway.operators.joins import skew_join
from sluiceway.operators.user_code import Columns, map_groups
from sluiceway.session import cut_and_measure, cut_lineage

# Captures a reference's name and optional prefix. Matches identically in Python and on the JVM.
REFERENCE = re.compile(r"\$\{((\w+:)?\S+?)\}", re.ASCII)
PREFIXED_NAME = r"\A\w+:\S"

RESOLVED = "resolved"
PARTIAL = "partial"
CIRCULAR = "circular"
UNSET = "unset"

# Approximate limit on the number of settings a task holds in memory.
MAX_SETTINGS_PER_TASK = 100_000

RESULT_SCHEMA = "scope string, key string, verdict string, value string"

# The resolution status and the resolved value.
Resolution = tuple[str, str | None]


def resolve_references(
    settings_df: DataFrame,
    outside: Mapping[str, str | None] | None = None,
    max_settings_per_task: int = MAX_SETTINGS_PER_TASK,
) -> DataFrame:
    """Resolve the string ``value`` of each distinct, non-null ``scope`` and ``key``.

    Prefixed names, such as ``env:ZONE``, are looked up in ``outside``; other names refer to keys in
    the same scope. Substituted text is not rescanned. The ``verdict`` is ``unset`` for a null value
    and ``circular`` if the references lead to a cycle; both produce a null ``value``. It is
    ``partial`` if a reference at any depth points to a missing or null value, else ``resolved``.
    """
    resolve = partial(_resolve_group, outside=dict(outside or {}))
    settings_df = cut_lineage(settings_df.select("scope", "key", "value"))
    scope_sizes_df = (
        settings_df.groupBy("scope")
        .count()
        .filter(F.col("count") > max_settings_per_task)
    )
    large_scopes_df, metrics = cut_and_measure(
        scope_sizes_df.select("scope"), scopes=F.count("*")
    )
    small_scope_settings_df = skew_join(
        settings_df, large_scopes_df, ["scope"], "left_anti"
    )
    results_df = map_groups(
        small_scope_settings_df, ["scope"], [], resolve, RESULT_SCHEMA
    )
    if not metrics["scopes"]:
        return results_df
    large_scope_settings_df = skew_join(
        settings_df, large_scopes_df, ["scope"], "left_semi"
    )
    return results_df.union(
        _resolve_in_regions(large_scope_settings_df, resolve, max_settings_per_task)
    )


def _resolve_in_regions(
    settings_df: DataFrame, resolve: partial, max_settings_per_task: int
) -> DataFrame:
    names = F.array_distinct(F.regexp_extract_all("value", F.lit(REFERENCE.pattern), 1))
    all_refs_df = settings_df.select("scope", "key", F.explode(names).alias("name"))
    targets_df = settings_df.select("scope", F.col("key").alias("name"))
    local_refs_df = all_refs_df.filter(~F.col("name").rlike(PREFIXED_NAME))
    refs_df = cut_lineage(
        skew_join(local_refs_df, targets_df, ["scope", "name"], "left_semi")
    )
    # Hashes only determine which settings share a task, so collisions do not affect correctness.
    node_id = F.xxhash64("scope", "key")
    edges_df = refs_df.select(
        node_id.alias("src"), F.xxhash64("scope", "name").alias("dst")
    )
    pending_df = settings_df.withColumn("node", node_id)
    resolved_df = settings_df.sparkSession.createDataFrame([], RESULT_SCHEMA).limit(0)
    for regions_df in iter_coarsened_regions(edges_df, max_settings_per_task):
        lookup_df = resolved_df.withColumnRenamed("key", "name")
        inputs_df = (
            skew_join(refs_df, lookup_df, ["scope", "name"], "left")
            .groupBy("scope", "key")
            .agg(F.collect_list(F.struct("name", "verdict", "value")).alias("inputs"))
        )
        with_regions_df = (
            pending_df.join(inputs_df, ["scope", "key"], "left")
            .join(regions_df, "node", "left")
            .withColumn("region", F.coalesce("region", "node"))
        )
        newly_resolved_df, metrics = cut_and_measure(
            map_groups(
                with_regions_df, ["scope", "region"], [], resolve, RESULT_SCHEMA
            ),
            settings=F.count("*"),
        )
        if not metrics["settings"]:
            break
        resolved_df = resolved_df.union(newly_resolved_df)
        pending_df, refs_df = (
            cut_lineage(df.join(newly_resolved_df, ["scope", "key"], "left_anti"))
            for df in (pending_df, refs_df)
        )
    return resolved_df.union(
        pending_df.select("scope", "key", F.lit(CIRCULAR), F.lit(None))
    )


def _resolve_group(
    rows: pa.RecordBatch, _before: None, outside: Mapping[str, str | None]
) -> Columns:
    """Resolve a full scope, or as much of a region as its ``inputs`` allow, in topological order."""
    templates = dict(zip(rows["key"].to_pylist(), rows["value"].to_pylist()))
    is_full_scope = "inputs" not in rows.schema.names
    inputs = [] if is_full_scope else rows["inputs"].flatten().to_pylist()
    resolved = {
        ref["name"]: (ref["verdict"], ref["value"]) for ref in inputs if ref["verdict"]
    }
    unresolved = templates.keys() | {
        ref["name"] for ref in inputs if not ref["verdict"]
    }

    dependencies, dependents = {}, defaultdict(list)
    for key, template in templates.items():
        names = {
            name for name, prefix in REFERENCE.findall(template or "") if not prefix
        }
        dependencies[key] = names & unresolved
        for name in dependencies[key]:
            dependents[name].append(key)
    ready_keys = [key for key, names in dependencies.items() if not names]
    for key in ready_keys:
        resolved[key] = _substitute_references(templates[key], resolved, outside)
        for dependent in dependents[key]:
            dependencies[dependent].remove(key)
            if not dependencies[dependent]:
                ready_keys.append(dependent)

    keys = list(templates) if is_full_scope else ready_keys
    resolutions = [resolved.get(key, (CIRCULAR, None)) for key in keys]
    return {
        "scope": [rows["scope"][0].as_py()] * len(keys),
        "key": keys,
        "verdict": [status for status, _ in resolutions],
        "value": [value for _, value in resolutions],
    }


def _substitute_references(
    template: str | None,
    resolved: Mapping[str, Resolution],
    outside: Mapping[str, str | None],
) -> Resolution:
    if template is None:
        return UNSET, None
    statuses = set()

    def replace_match(match: re.Match) -> str:
        name, prefix = match.groups()
        status, value = (
            (RESOLVED, outside.get(name))
            if prefix
            else resolved.get(name, (UNSET, None))
        )
        statuses.add(PARTIAL if value is None else status)
        return match[0] if value is None else value

    text = REFERENCE.sub(replace_match, template)
    return PARTIAL if PARTIAL in statuses else RESOLVED, text

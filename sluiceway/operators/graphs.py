"""Iterative graph algorithms over edge tables.

Spark partitions the edges and merges the per-task results. Each task runs the algorithm to
convergence on its local edges, which saves whole iterations once the remaining graph is small.
Every iteration is checkpointed to shared storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.joins import skew_join
from sluiceway.session import cut_and_measure, cut_lineage

# Approximate maximum number of edges a task holds in memory at a time.
CHUNK_EDGES = 1_000_000

# Most paths are short, so run this many shortest-path iterations before paying to build regions.
PLAIN_ITERATIONS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the bigint edges ``(src, dst)``.

    A component is identified by one of its nodes. Each iteration contracts every node into a
    randomly chosen leader among its neighbours, so the graph shrinks by a constant factor and
    the number of iterations is logarithmic even for chains (Bögeholz, Brand and Todor, 2020).
    """
    label_mappings: list[DataFrame] = []
    while True:
        local_leaders = edges.select("src", "dst").mapInArrow(
            partial(_find_local_leaders, seed=len(label_mappings)),
            "node long, component long, draw long",
        )
        leaders = local_leaders.groupBy("node").agg(
            F.min_by("component", "draw").alias("component")
        )
        label_mappings.append(cut_lineage(leaders))
        for endpoint in ("src", "dst"):
            edges = _relabel(edges, endpoint, label_mappings[-1])
        endpoints = [
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
        ]
        contracted_edges = (
            edges.where(F.col("src") != F.col("dst")).select(*endpoints).distinct()
        )
        edges, num_edges = checkpoint_edges(contracted_edges)
        if not num_edges:
            break
    labels = label_mappings.pop()
    while label_mappings:
        labels = cut_lineage(_relabel(label_mappings.pop(), "component", labels))
    return labels.select("node", "component")


def find_local_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node in its component, in memory."""
    parent = np.arange(size)
    while not np.array_equal(src_root := parent[src], dst_root := parent[dst]):
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count edges, then coalesce them into the fewest partitions that hold them."""
    checkpointed, metrics = cut_and_measure(edges, edges=F.count("*"))
    return checkpointed.coalesce(metrics["edges"] // CHUNK_EDGES + 1), metrics["edges"]


def iter_coarsened_regions(
    edges: DataFrame, most_edges: int = CHUNK_EDGES
) -> Iterator[DataFrame]:
    """Yield progressively coarser graph partitionings, each mapping ``node`` to ``region``.

    A component of up to ``most_edges`` edges is one region from the start. In a larger one each
    node starts as its own region, and every step merges adjacent regions up to that size limit.
    """
    edges, _ = checkpoint_edges(edges.select("src", "dst"))
    degrees = (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
    )
    regions = cut_lineage(degrees.withColumn("region", F.col("node")))
    regions, all_merged = _merge_regions(
        regions, connected_components(edges), most_edges
    )
    for step in count():
        yield regions.select("node", "region")
        if not all_merged:
            regions, _ = _merge_regions(
                regions, _assign_region_leaders(edges, regions, step), most_edges
            )


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, max_region_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return ``node``, ``distance`` and nearest ``origin`` for every node reachable from an origin.

    ``edges`` has bigint endpoints ``src`` and ``dst`` and a non-negative int ``cost``. ``origins``
    has ``node`` and a bigint ``origin``. Distance ties are broken by the smallest origin.

    If paths turn out to be long, edges are partitioned using ``iter_coarsened_regions``. One
    iteration then traverses a whole region of up to ``max_region_edges``, regardless of its depth.
    """
    labels = origins.select(
        "node", F.lit(0).alias("distance"), "origin", F.lit(True).alias("new")
    )
    search_edges, regions = edges, None
    for iteration in count(1):
        frontier = labels.where("new").select(
            F.col("node").alias("src"), "distance", "origin"
        )
        labelled_edges = skew_join(
            search_edges, frontier, ["src"], "left", sample_from=edges
        )
        if regions:
            labelled_edges = labelled_edges.hint(
                "rebalance", "region"
            ).sortWithinPartitions("region")
        candidates = labelled_edges.mapInArrow(
            _find_local_shortest_paths, "node long, distance int, origin long"
        )
        # A candidate that ties with the current label sorts after it, so it is not marked as new.
        best_labels = (
            labels.withColumn("new", F.lit(False))
            .unionByName(candidates.withColumn("new", F.lit(True)))
            .groupBy("node")
            .agg(F.min(F.struct("distance", "origin", "new")).alias("label"))
        )
        min_new_distance = F.min(F.when(F.col("new"), F.col("distance")))
        labels, metrics = cut_and_measure(
            best_labels.select("node", "label.*"), nearest=min_new_distance
        )
        if metrics["nearest"] is None:
            break
        # Later candidates all extend an updated label, so smaller distances are already final.
        settled_nodes = labels.where(F.col("distance") < metrics["nearest"]).selectExpr(
            "node AS dst"
        )
        remaining_edges = skew_join(edges, settled_nodes, ["dst"], "left_anti")
        search_edges = edges = cut_lineage(remaining_edges.hint("rebalance"))
        if iteration >= PLAIN_ITERATIONS:
            regions = regions or iter_coarsened_regions(edges, max_region_edges)
            search_edges = skew_join(
                edges, next(regions).toDF("src", "region"), ["src"], "left"
            )
    return labels.drop("new")


def page_rank(
    nodes: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    iterations: int,
    damping: float,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after a fixed number of iterations.

    ``nodes`` has ``node`` and its out-degree, ``fan_out``. Dangling nodes (out-degree 0) contribute
    to all nodes. ``propagate`` maps rows of ``node`` and ``amount`` to one such row per receiving
    node. Scores average 1 while iterating and are normalised to sum to 1 at the end.
    """
    dangling_score = F.zeroifnull(F.sum(F.when(F.col("fan_out") == 0, F.col("score"))))
    scores = nodes.select("node", "fan_out", F.lit(1.0).alias("score"))
    metrics = scores.agg(
        F.count("*").alias("nodes"), dangling_score.alias("stranded")
    ).first()
    num_nodes = max(metrics["nodes"], 1)
    for _ in range(iterations):
        contribution = (F.col("score") / F.col("fan_out")).alias("amount")
        received = propagate(
            scores.where(F.col("fan_out") > 0).select("node", contribution)
        )
        base_score = 1 - damping + damping * metrics["stranded"] / num_nodes
        scores, metrics = cut_and_measure(
            scores.select("node", "fan_out", F.lit(0.0).alias("amount"))
            .unionByName(received, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("fan_out").alias("fan_out"),
                (base_score + damping * F.sum("amount")).alias("score"),
            ),
            stranded=dangling_score,
        )
    return scores.select("node", (F.col("score") / num_nodes).alias("score"))


def _merge_regions(
    regions: DataFrame, leaders: DataFrame, most_edges: int
) -> tuple[DataFrame, bool]:
    """Merge regions that share a leader if they fit the size limit, and report whether all did."""
    candidates = _relabel(
        regions.withColumn("leader", F.col("region")), "leader", leaders
    )
    within_limit = (F.sum("count") <= 2 * most_edges).alias("fits")
    size_checks, metrics = cut_and_measure(
        candidates.groupBy("leader").agg(within_limit), all=F.bool_and("fits")
    )
    merged = skew_join(candidates, size_checks, ["leader"], "left").select(
        "node",
        "count",
        F.when(F.col("fits"), F.col("leader")).otherwise(F.col("region")),
    )
    return (
        cut_lineage(merged.toDF("node", "count", "region")),
        metrics["all"] is not False,
    )


def _assign_region_leaders(
    edges: DataFrame, regions: DataFrame, seed: int
) -> DataFrame:
    """Choose each region's leader by taking two hops towards the lowest-hash neighbour."""
    labels = regions.select("node", F.col("region").alias("component"))
    region_edges = _relabel(_relabel(edges, "src", labels), "dst", labels)
    endpoints = [F.col("src"), F.col("dst")]
    min_hash_endpoint = F.least(
        *[F.struct(F.xxhash64(col, F.lit(seed)), col.alias("id")) for col in endpoints]
    )
    candidates = region_edges.select(
        F.explode(F.array(*endpoints)).alias("node"), min_hash_endpoint.alias("draw")
    )
    leaders = cut_lineage(
        candidates.groupBy("node").agg(F.min("draw")["id"].alias("component"))
    )
    return cut_lineage(_relabel(leaders, "component", leaders))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= CHUNK_EDGES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _find_local_leaders(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node in its connected component within the chunk."""
    for chunk in _iter_chunks(batches):
        endpoints = np.concatenate([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        # Both hashes are bijective on 64 bits, so distinct nodes never collide.
        hashes = pd.util.hash_array(
            pd.util.hash_array(endpoints) + np.uint64(seed)
        ).view(np.int64)
        node_hashes, first_index, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        leader = find_local_components(len(node_hashes), *np.split(inverse, 2))
        nodes = endpoints[first_index]
        yield pa.record_batch(
            {"node": nodes, "component": nodes[leader], "draw": node_hashes[leader]}
        )


def _find_local_shortest_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run multi-source Dijkstra from each chunk's labelled nodes and yield the improved labels."""
    for chunk in _iter_chunks(batches):
        chunk = chunk.sort_by("src")
        endpoints = np.concatenate([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        nodes, inverse = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(inverse, 2)
        edge_offsets = np.searchsorted(src, np.arange(len(nodes) + 1))

        # Encode labels as distance * scale + origin rank, so they sort by distance, then origin.
        labelled_edges = chunk.filter(has_label := chunk["distance"].is_valid())
        origins, ranks = np.unique(
            labelled_edges["origin"].to_numpy(), return_inverse=True
        )
        scale = max(len(origins), 1)
        infinity = np.iinfo(np.int64).max
        costs = chunk["cost"].to_numpy().astype(np.int64) * scale
        labels = np.full(len(nodes), infinity)
        sources = src[has_label.to_numpy()]
        labels[sources] = (
            labelled_edges["distance"].to_numpy().astype(np.int64) * scale + ranks
        )

        initial_labels = labels.copy()
        frontier = np.unique(sources)
        while len(frontier):
            is_nearest = labels[frontier] // scale == labels[frontier].min() // scale
            active = frontier[is_nearest]
            degrees = edge_offsets[active + 1] - edge_offsets[active]
            out_edges = np.repeat(
                edge_offsets[active + 1] - np.cumsum(degrees), degrees
            )
            out_edges += np.arange(len(out_edges))
            candidates = labels[src[out_edges]] + costs[out_edges]
            targets = dst[out_edges]
            frontier = np.union1d(
                frontier[~is_nearest], targets[candidates < labels[targets]]
            )
            np.minimum.at(labels, targets, candidates)
        improved = np.flatnonzero(labels < initial_labels)
        distances, ranks = np.divmod(labels[improved], scale)
        yield pa.record_batch(
            [nodes[improved], distances.astype(np.int32), origins[ranks]],
            names=["node", "distance", "origin"],
        )

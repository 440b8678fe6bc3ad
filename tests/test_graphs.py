"""Test graph algorithms on graphs partitioned so that no single task can compute the result."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sluiceway.operators import graphs
from sluiceway.session import clone_session
from tests.comparing import assert_rows, collect_rows
from tests.test_lineage import breadth_first_search


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE coalescing disabled, so even tiny graphs stay distributed."""
    return clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def test_connected_components_merge_across_partitions(scattered):
    edges_df = (
        scattered.range(600)
        .filter("id % 200 <> 199")
        .selectExpr("id AS src", "id + 1 AS dst")
    )
    labels = collect_rows(graphs.connected_components(edges_df.repartition(8)))
    assert len(labels) == 600 and len({component for _, component in labels}) == 3
    assert all(node // 200 == component // 200 for node, component in labels)


def test_shortest_paths_converge_across_partitions(scattered):
    rng = random.Random(4)
    edges = {(rng.randrange(300), rng.randrange(3, 300)) for _ in range(900)}
    rows = [(*edge, 1) for edge in edges]
    edges_df = scattered.createDataFrame(rows, "src long, dst long, cost int")
    origins_df = scattered.range(3).selectExpr("id AS node", "id AS origin")
    expected = [
        (node, *label) for node, label in breadth_first_search(edges, range(3)).items()
    ]
    assert_rows(graphs.find_nearest_origins(edges_df, origins_df), expected)


def make_ladder_graph(session, levels):
    """Build a graph with two nodes per level, each with an edge to both nodes of the next level."""
    edge_exprs = ["id DIV 2 AS src", "id DIV 4 * 2 + 2 + id % 2 AS dst", "1 AS cost"]
    return session.range(4 * levels).selectExpr(*edge_exprs).repartition(8)


@pytest.mark.parametrize(
    ("levels", "region_edges"), [(500, graphs.CHUNK_EDGES), (100, 300)]
)
def test_deep_graph_converges_in_few_iterations(
    scattered, monkeypatch, levels, region_edges
):
    metric_names = []
    original_cut_and_measure = graphs.cut_and_measure

    def spy_cut_and_measure(df, **metrics):
        metric_names.extend(metrics)
        return original_cut_and_measure(df, **metrics)

    monkeypatch.setattr(graphs, "cut_and_measure", spy_cut_and_measure)
    origins_df = scattered.range(2).selectExpr("id AS node", "id AS origin")
    nearest_df = graphs.find_nearest_origins(
        make_ladder_graph(scattered, levels), origins_df, region_edges
    )
    assert_rows(nearest_df, [(n, n // 2, int(n == 1)) for n in range(2 * levels + 2)])
    assert metric_names.count("nearest") < 20


def test_only_components_within_edge_limit_coarsen_to_one_region(spark):
    edges_df = make_ladder_graph(spark, 100).union(
        make_ladder_graph(spark, 5).selectExpr("~src", "~dst", "cost")
    )
    regions = graphs.iter_coarsened_regions(edges_df, most_edges=40)
    for _ in range(3):
        region_sizes = Counter(region for _, region in collect_rows(next(regions)))
    assert [size for region, size in region_sizes.items() if region < 0] == [12]
    assert 10 < len(region_sizes) < 100 and max(region_sizes.values()) <= 22

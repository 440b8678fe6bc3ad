"""Test lineage jobs against Python reference implementations that work on the edge list."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sluiceway.jobs import lineage
from sluiceway.operators import lineage as operators
from tests.comparing import assert_rows, read_table_rows
from tests.made_up import write_tables


def build_lineage_graph(accesses):
    tables_by_job = defaultdict(lambda: defaultdict(set))
    for row in accesses:
        if row["job_key"] and row["table_id"] is not None:
            tables_by_job[row["job_key"]][row["access_kind"]].add(row["table_id"])
    pairs = {
        (a, b)
        for job in tables_by_job.values()
        for a in job["read"]
        for b in job["write"]
    }
    links = {(a, b) for a, b in pairs if a != b}
    return links, {
        table
        for job in tables_by_job.values()
        for tables in job.values()
        for table in tables
    }


def make_edge_case_accesses():
    """Build a long chain, a cycle with no source, and overlapping high fan-in/fan-out jobs."""
    jobs = [([n], [n + 1]) for n in range(100, 400)] + [
        ([500], [501]),
        ([501], [500]),
        ([9], [9]),
    ]
    jobs += [
        (range(20), range(15, 40)),
        (range(10, 30), range(35, 60)),
        ([0, 70], [15, 71]),
    ]
    jobs += [([600], [600]), ([601, 602], []), ([], [603, 604]), ([59], [250])]
    return [
        {"job_key": f"j{job_index}", "table_id": table_id, "access_kind": kind}
        for job_index, reads_and_writes in enumerate(jobs)
        for kind, table_ids in zip(["read", "write"], reads_and_writes)
        for table_id in table_ids
    ]


def expected_families(links, nodes):
    component_by_node = {node: {node} for node in nodes}
    for a, b in links:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def breadth_first_search(links, sources):
    frontier, visited, depth = {source: source for source in sources}, {}, 0
    while frontier:
        visited |= {node: (depth, source) for node, source in frontier.items()}
        candidates = sorted(
            (frontier[a], b) for a, b in links if a in frontier and b not in visited
        )
        frontier, depth = {
            node: source for source, node in reversed(candidates)
        }, depth + 1
    return visited


def expected_depths(links, _nodes):
    src_nodes, dst_nodes = map(set, zip(*links))
    visited = breadth_first_search(links, src_nodes - dst_nodes)
    return [(node, *visited.get(node, (None, None))) for node in src_nodes | dst_nodes]


def expected_importance(links, _nodes):
    upstream = {
        node: [a for a, b in links if b == node] for link in links for node in link
    }
    scores = dict.fromkeys(upstream, 1 / len(upstream))
    for _ in range(10):
        contributions = defaultdict(float)
        for node, score in scores.items():
            for target in (targets := upstream[node] or upstream):
                contributions[target] += score / len(targets)
        scores = {
            node: 0.15 / len(upstream) + 0.85 * contributions[node] for node in upstream
        }
    return [
        (node, score, sum(a == node for a, _ in links))
        for node, score in scores.items()
    ]


REFERENCE_IMPLEMENTATIONS = {
    lineage.table_importance: expected_importance,
    lineage.table_depths: expected_depths,
    lineage.table_families: expected_families,
}


@pytest.fixture(scope="module")
def comparisons(
    side_by_side, spark, medium_dir, strained, awkward_dir, tmp_path_factory
):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("shaped"), table_accesses=make_edge_case_accesses()
    )
    scenarios = {
        "supplied": (spark, medium_dir),
        "awkward": (strained, awkward_dir),
        "shaped": (spark, edge_case_dir),
    }

    def compare(job, data):
        session, data_dir = scenarios[data]
        links, nodes = build_lineage_graph(read_table_rows(data_dir, "table_accesses"))
        assert_rows(
            job(session, data_dir), REFERENCE_IMPLEMENTATIONS[job](links, nodes)
        )

    return side_by_side(compare)


@pytest.mark.parametrize("data", ["supplied", "awkward", "shaped"])
@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(comparisons, job, data):
    comparisons[job, data].result()


def test_ranking_many_wide_jobs_does_not_materialize_read_write_pairs(
    spark, monkeypatch
):
    checkpoints = []
    original_cut_lineage = operators.cut_lineage

    def spy_cut_lineage(df):
        checkpoints.append(original_cut_lineage(df))
        return checkpoints[-1]

    monkeypatch.setattr(operators, "cut_lineage", spy_cut_lineage)
    num_jobs, fan_out = 1500, 40
    accesses_df = spark.range(num_jobs * 2 * fan_out).selectExpr(
        f"string(id DIV {2 * fan_out}) job",
        "id node",
        "id % 2 = 0 AS reads",
        "NOT reads AS writes",
    )
    ranks_df = operators.ranks(accesses_df, iterations=1, damping=0.85)
    assert_rows(
        ranks_df.groupBy("feeds").count(),
        [(0, num_jobs * fan_out), (fan_out, num_jobs * fan_out)],
    )
    assert max(df.count() for df in checkpoints) <= accesses_df.count()

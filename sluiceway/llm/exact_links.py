"""Count exact similarity links between candidate texts without materializing the pairs.

Candidates are grouped into clusters, and each cluster is partitioned into blocks. A task intersects
the shingle sets of two blocks by matrix multiplication and emits only a link count and a
spanning-tree edge per text.

In a large cluster, each set is encoded as its symmetric difference from a pivot, the shingles found
in most members. These differences are small and preserve pairwise distances. Since Jaccard distance
is a metric, all texts within half the maximum distance of the pivot are linked to each other. Links
within this core are counted without comparisons; only non-core members are compared to all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    chunk_batches,
    run_start_mask,
    unpack_binary_column,
)
from sluiceway.llm.words import WordBatch
from sluiceway.operators.graphs import (
    connected_components,
    find_local_components,
    checkpoint_edges,
)
from sluiceway.operators.joins import skew_join
from sluiceway.session import cut_and_measure, cut_lineage

# Target number of texts per block. Blocks hold fewer texts if they would exceed the shingle target.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 500_000
MATRIX_COLUMNS = 2048

# Number of texts sampled to build a pivot by majority vote. Smaller clusters have no pivot.
PIVOT_SAMPLE_SIZE = 9

DIFFERENCES_SCHEMA = (
    "cluster long, node long, copies long, size long, core boolean, difference binary"
)
LINKS_SCHEMA = "src long, dst long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``threshold``) for linking texts."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and a threshold above 0 and at most 1"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = WordBatch(texts).shingles(self.words)
        sorted_shingles = (
            np.sort(hashes[start:stop]) for start, stop in pairwise(offsets)
        )
        return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def count_links(
    members: DataFrame, similarity: SimilarityConfig, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Count the similarity links within each cluster.

    ``members`` must be materialized, with columns ``cluster``, ``node``, ``text`` and ``copies``.
    Summing ``links`` by ``src`` gives the total copies of all other nodes linked to that node.
    The edges ``(src, dst)`` have the same connected components as the full similarity graph.
    """
    return _compute_links(
        _encode_against_pivots(members, similarity), similarity, block_texts
    )


def find_connecting_edges(
    members: DataFrame, similarity: SimilarityConfig, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return edges with the same connectivity as ``count_links``, without the counts.

    This takes far fewer comparisons in a large cluster. Each block is first compared with itself
    and with the cluster's first block. The largest resulting component is then treated as the core,
    since additional links within it cannot change connectivity.
    """
    encoded_df = _encode_against_pivots(members, similarity)
    first_pass = _compute_links(
        encoded_df, similarity, block_texts, only_first_block=True
    )
    edges, _ = checkpoint_edges(first_pass.drop("links"))
    pending = (
        _compute_block_layouts(encoded_df, block_texts)
        .filter(F.col("outer_blocks") > 1)
        .select("cluster")
    )
    pending, metrics = cut_and_measure(pending, clusters=F.count("*"))
    if not metrics["clusters"]:
        return edges
    pending_members = skew_join(
        encoded_df.drop("core"), pending, ["cluster"], "left_semi"
    )
    labelled = cut_lineage(
        pending_members.join(connected_components(edges), "node", "left")
    )
    sizes = labelled.dropna(subset="component").groupBy("cluster", "component").count()
    largest = sizes.groupBy("cluster").agg(
        F.max_by("component", "count").alias("largest")
    )
    with_new_core = skew_join(
        labelled, cut_lineage(largest), ["cluster"], "left"
    ).withColumn(
        "core", F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
    )
    second_pass = _compute_links(
        with_new_core.select(encoded_df.columns), similarity, block_texts
    )
    return edges.union(second_pass.drop("links"))


def _encode_against_pivots(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    encode = partial(_compute_pivot_differences, similarity=similarity)
    with_pivots = skew_join(
        members, _compute_pivots(members, similarity), ["cluster"], "left"
    )
    return cut_lineage(with_pivots.mapInArrow(encode, DIFFERENCES_SCHEMA))


def _compute_block_layouts(encoded_df: DataFrame, block_texts: int) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        n_shingles = F.sum(F.when(condition, F.octet_length("difference") / 8))
        return F.ceil(
            F.greatest(F.count_if(condition) / block_texts, n_shingles / BLOCK_SHINGLES)
        )

    is_core = F.col("core")
    return encoded_df.groupBy("cluster").agg(
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("node"))).alias("core_leader"),
    )


def _compute_links(
    encoded_df: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
    only_first_block: bool = False,
) -> DataFrame:
    is_core = F.col("core")
    with_layout = skew_join(
        encoded_df,
        cut_lineage(_compute_block_layouts(encoded_df, block_texts)),
        ["cluster"],
        "left",
    )
    other_core_copies = F.col("core_copies") - F.col("copies")
    core_links = with_layout.filter(is_core).select(
        "node", "core_leader", other_core_copies
    )

    # Core blocks are numbered last and are compared only with non-core blocks.
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_core, n_outer + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    if only_first_block:
        first_pass_blocks = F.when(is_core, F.array(F.lit(0))).otherwise(
            F.array(F.lit(0), block)
        )
        other_blocks = F.when(block == 0, other_blocks).otherwise(first_pass_blocks)
    block_pairs = (
        with_layout.filter(n_outer > 0)
        .select(
            *encoded_df.columns,
            block.alias("block"),
            F.explode(other_blocks).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )

    def compare_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, similarity.threshold)

    return (
        block_pairs.groupBy("cluster", "low", "high")
        .applyInArrow(compare_pair, LINKS_SCHEMA)
        .union(core_links)
    )


def _compute_pivots(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_pivot(sample: pa.Table) -> pa.Table:
        shingle_sets = similarity.sets(sample["text"].combine_chunks())
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        pivot = shingles[2 * counts > len(shingle_sets)].tobytes()
        return pa.table({"cluster": sample["cluster"][:1], "pivot": [pivot]})

    hash_rank = F.row_number().over(
        Window.partitionBy("cluster").orderBy(F.xxhash64("node"))
    )
    ranked_nodes = members.select("cluster", "node", hash_rank.alias("turn"))
    sampled_nodes = ranked_nodes.filter(F.col("turn") <= PIVOT_SAMPLE_SIZE)
    with_counts = sampled_nodes.withColumn(
        "voters", F.count("*").over(Window.partitionBy("cluster"))
    )
    sample_df = members.join(
        with_counts.filter(F.col("voters") == PIVOT_SAMPLE_SIZE), "node", "left_semi"
    )
    return cut_lineage(
        sample_df.groupBy("cluster").applyInArrow(
            build_pivot, "cluster long, pivot binary"
        )
    )


def _compute_pivot_differences(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        shingle_sets = similarity.sets(chunk["text"])
        pivots, offsets = unpack_binary_column(chunk["pivot"], np.uint64)
        differences = [
            (
                np.setxor1d(hashes, pivots[start:stop], assume_unique=True)
                if stop > start
                else hashes
            )
            for hashes, (start, stop) in zip(shingle_sets, pairwise(offsets))
        ]
        sizes, diff_sizes = (
            np.array([len(s) for s in sets]) for sets in (shingle_sets, differences)
        )
        distances = 2 * diff_sizes / (sizes + np.diff(offsets) + diff_sizes)
        yield pa.record_batch(
            {name: chunk[name] for name in ("cluster", "node", "copies")}
            | {
                "size": sizes,
                "core": 2 * distances < 1 - similarity.threshold,
                "difference": pack_binary_column(
                    np.concatenate(differences), lengths_to_offsets(diff_sizes)
                ),
            }
        )


def _compare_blocks(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Compute the links between two blocks, or within one block if ``low`` equals ``high``."""
    nodes, copies, sizes, block, low, high = (
        block_pair[name].to_numpy()
        for name in ("node", "copies", "size", "block", "low", "high")
    )
    elements, offsets = unpack_binary_column(
        block_pair["difference"].combine_chunks(), np.uint64
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    lengths = np.diff(offsets)
    overlaps = _intersection_sizes(elements, lengths, left, right)
    diff_sizes = np.add.outer(lengths[left], lengths[right]) - 2 * overlaps
    size_sums = np.add.outer(sizes[left], sizes[right])
    adjacency = ((size_sums - diff_sizes) / (size_sums + diff_sizes) >= threshold) & (
        left[:, None] != right
    )
    links = np.zeros(len(nodes), np.int64)
    links[left], links[right] = adjacency @ copies[right], copies[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    roots = find_local_components(len(nodes), left[rows], right[columns])
    linked = np.flatnonzero(links)
    return pa.table(
        {"src": nodes[linked], "dst": nodes[roots[linked]], "links": links[linked]}
    )


def _intersection_sizes(
    elements: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` sets.

    Entries that pair a set with itself are not meaningful.
    """
    order = np.argsort(elements)
    is_first = run_start_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True)[: len(is_first)])
    set_indices = np.repeat(np.arange(len(lengths)), lengths)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_starts = np.flatnonzero(run_start_mask(columns // MATRIX_COLUMNS))
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(lengths), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - columns[start]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps

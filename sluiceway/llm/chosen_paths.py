"""Set similarity join using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash sketch of ``SKETCH_TOKENS`` tokens. A bucket is split by
sampling a few sketch positions and grouping its sets by their token at each one, so sets collide
only as long as their sampled tokens match. A bucket samples ``1 / threshold`` positions on average,
just enough to keep a pair at the threshold together while less similar pairs separate quickly.
Small buckets are compared by brute force, and the search is repeated to reach the target recall.

Each set's paths can be computed independently, so Spark shuffles only paths and node IDs, for
several levels and all repetitions at once. Buckets emit spanning trees of their similar sets
instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    unpack_binary_column,
)
from sluiceway.llm.words import GOLDEN_GAMMA, mix64
from sluiceway.operators.graphs import find_local_components
from sluiceway.operators.joins import skew_join
from sluiceway.session import cut_and_measure, cut_lineage

SKETCH_TOKENS = 128
SMALL_BUCKET_SIZE = 256
LEVELS_PER_SHUFFLE = 4

# The search depth is chosen to separate any number of sets with this pairwise similarity.
BACKGROUND_SIMILARITY = 0.4

# A pair is rejected only if its sketch similarity is this many standard errors below the threshold.
SKETCH_MARGIN = 4.5


def sketch(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute 16-bit MinHash tokens for each non-empty slice of well-mixed 64-bit ``elements``."""
    high_bits = (elements >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    tokens = np.empty((len(offsets) - 1, SKETCH_TOKENS), np.uint16)
    permuted = np.empty_like(high_bits)
    for position, multiplier in enumerate(multipliers):
        np.multiply(high_bits, multiplier, out=permuted)
        tokens[:, position] = np.minimum.reduceat(permuted, offsets[:-1])
    return pack_binary_column(tokens.ravel(), np.arange(len(offsets)) * SKETCH_TOKENS)


def find_candidate_edges(
    sets: DataFrame,
    n_sets: int,
    threshold: float,
    recall: float,
    small_bucket_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return candidate edges ``(src, dst)`` for a DataFrame of ``node`` and ``sketch``.

    Two sets with a Jaccard similarity of at least ``threshold`` end up in the same connected
    component with probability at least ``recall``. If a bucket is still large at the last level,
    its sets are assumed to be similar and are all connected.
    """
    depth = math.log(max(n_sets / small_bucket_size, 2), 1 / BACKGROUND_SIMILARITY)
    n_shuffles = math.ceil(depth / LEVELS_PER_SHUFFLE)
    repetitions = repetitions_for_recall(
        recall, threshold, n_shuffles * LEVELS_PER_SHUFFLE
    )
    sets = sets.select("node", "sketch")
    active_sets = sets.withColumn(
        "paths", F.sequence(F.lit(1), F.lit(repetitions).cast("long"))
    )
    is_small = F.col("size") <= small_bucket_size
    small_bucket_dfs = []
    for _ in range(n_shuffles):
        split_buckets = partial(_split_buckets, threshold=threshold)
        paths = cut_lineage(
            active_sets.mapInArrow(split_buckets, "node long, path long")
        )
        bucket_sizes = paths.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("dst")
        )
        buckets, metrics = cut_and_measure(
            bucket_sizes.filter("size > 1"), large=F.count_if(~is_small)
        )
        members = cut_lineage(
            skew_join(paths, buckets, ["path"], "left").filter("size > 1")
        )
        small_bucket_dfs.append(members.filter(is_small))
        large_bucket_df = members.filter(~is_small)
        if not metrics["large"]:
            break
        active_sets = sets.join(
            large_bucket_df.groupBy("node").agg(F.collect_list("path").alias("paths")),
            "node",
        )
    small_bucket_edges = _compare_small_buckets(
        reduce(DataFrame.union, small_bucket_dfs), sets, threshold
    )
    return small_bucket_edges.union(large_bucket_df.select("node", "dst")).distinct()


def repetitions_for_recall(recall: float, threshold: float, depth: int) -> int:
    """Return the fewest repetitions that reach ``recall`` at ``depth`` for a pair at the threshold."""
    shared_tokens = np.arange(SKETCH_TOKENS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SKETCH_TOKENS, n)) for n in shared_tokens]
    )
    pmf = (
        binomial_coeffs
        * threshold**shared_tokens
        * (1 - threshold) ** (SKETCH_TOKENS - shared_tokens)
    )
    p_extra_child, min_children = math.modf(1 / threshold)
    p_miss = np.zeros(len(shared_tokens))
    for _ in range(depth):
        p_child_miss = 1 - shared_tokens / SKETCH_TOKENS * (1 - p_miss)
        p_miss = p_child_miss**min_children * (
            1 - p_extra_child + p_extra_child * p_child_miss
        )
    p_miss[shared_tokens < _min_shared_tokens(threshold)] = 1
    if not 0 < recall < 1 - pmf[p_miss == 1].sum():
        raise ValueError(f"a recall of {recall} cannot be promised")
    return next(
        repetitions
        for repetitions in count(1)
        if 1 - pmf @ p_miss**repetitions >= recall
    )


def _min_shared_tokens(threshold: float) -> float:
    std_error = math.sqrt(SKETCH_TOKENS * threshold * (1 - threshold))
    return SKETCH_TOKENS * threshold - SKETCH_MARGIN * std_error


def _unpack_sketches(sketches: pa.Array) -> np.ndarray:
    return unpack_binary_column(sketches, np.uint16)[0].reshape(-1, SKETCH_TOKENS)


def _split_buckets(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Split buckets over several levels. The sampled positions depend only on the bucket's path."""
    for batch in batches:
        tokens = _unpack_sketches(batch["sketch"])
        row_indices = pc.list_parent_indices(batch["paths"]).to_numpy()
        paths = pc.list_flatten(batch["paths"]).to_numpy().view(np.uint64)
        for _ in range(LEVELS_PER_SHUFFLE):
            path_hashes = mix64(paths)
            child_counts = (1 / threshold + (path_hashes >> 11) / 2**53).astype(
                np.int64
            )
            child_numbers = concat_ranges(
                np.ones_like(child_counts), child_counts
            ).view(np.uint64)
            row_indices = np.repeat(row_indices, child_counts)
            samples = mix64(
                np.repeat(path_hashes, child_counts) + child_numbers * GOLDEN_GAMMA
            )
            paths = mix64(
                samples + tokens[row_indices, (samples % SKETCH_TOKENS).view(np.int64)]
            )
        yield pa.record_batch(
            {"node": batch["node"].take(row_indices), "path": paths.view(np.int64)}
        )


def _compare_small_buckets(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    min_shared = _min_shared_tokens(threshold)

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sketches = pc.list_flatten(batch["sets"]).flatten()
            tokens = _unpack_sketches(sketches)
            roots = np.arange(len(nodes))
            for start, stop in pairwise(
                lengths_to_offsets(batch["sets"].value_lengths().to_numpy())
            ):
                bucket = tokens[start:stop]
                is_similar = (bucket[:, None] == bucket).sum(
                    axis=2, dtype=np.int16
                ) >= min_shared
                roots[start:stop] = start + find_local_components(
                    len(bucket), *np.nonzero(is_similar)
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"src": nodes.take(non_roots), "dst": nodes.take(roots[non_roots])}
            )

    # Similar sets collide on many paths, so deduplicate buckets by membership before comparing.
    buckets = members.groupBy("path").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    distinct_buckets = buckets.groupBy("nodes").agg(F.min("path").alias("path"))
    return (
        distinct_buckets.select("path", F.explode("nodes").alias("node"))
        .join(sets, "node")
        .groupBy("path")
        .agg(F.collect_list(F.struct("node", "sketch")).alias("sets"))
        .mapInArrow(compare_sketches, "src long, dst long")
    )

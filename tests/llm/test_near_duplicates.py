from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import chosen_paths
from sluiceway.llm.exact_links import (
    SimilarityConfig,
    find_connecting_edges,
    count_links,
)
from sluiceway.llm.near_duplicates import (
    drop_near_duplicates,
    assign_similarity_classes,
)
from sluiceway.llm.queries import near_duplicate_classes
from sluiceway.llm.words import mix64
from sluiceway.operators.graphs import find_local_components
from sluiceway.session import clone_session, cut_lineage
from tests.comparing import assert_rows, get_query_plan, collect_rows, read_table_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    random_words,
    words_of,
)


def brute_force_clusters(rows):
    """Return each row's ID, class ID and link count by comparing all pairs that share a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = words_of(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_index)
    pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    links = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    degrees = Counter(node for link in links for node in link)
    ids_by_component = defaultdict(list)
    components = find_local_components(len(rows), *np.array(links).T)
    for component, (doc_id, _) in zip(components, rows):
        ids_by_component[component] += [] if doc_id is None else [doc_id]
    class_ids = [
        min(ids_by_component[component], default=None) for component in components
    ]
    return [(doc_id, class_ids[n], degrees[n]) for n, (doc_id, _) in enumerate(rows)]


@pytest.fixture(scope="module")
def tangled():
    """Generate duplicates, near-duplicates around the threshold, an edit chain and a boundary pair."""
    rng = random.Random(1)
    original, chain, boundary = (
        random_words(rng, 150),
        random_words(rng, 120),
        random_words(rng, 104),
    )
    texts = [original] * 30 + [
        apply_random_edits(rng, original, 1 + n % 4) for n in range(90)
    ]
    texts += [chain := apply_random_edits(rng, chain, 2) for _ in range(20)]
    texts += [
        boundary,
        boundary[:84],
        boundary[21:],
        ["a"] * 5,
        ["a"] * 9,
        ["a", "b"],
        ["a", "", "b"],
    ]
    texts += [random_words(rng, 40) + original[:60] for _ in range(40)]
    rng.shuffle(texts)
    return make_edge_case_rows(long_words=20_000) + [
        (n, " ".join(words)) for n, words in enumerate(texts)
    ]


def test_classes_and_links_match_brute_force_with_small_buckets_and_blocks(
    strained, tangled
):
    classes_df = assign_similarity_classes(documents(strained, tangled), small_bucket=8)
    assert_rows(classes_df, brute_force_clusters(tangled))


def test_keeps_one_row_per_class_and_preserves_columns(spark, tangled):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(
        cut_lineage(documents(session, tangled)), small_bucket=8
    )
    assert get_query_plan(deduped_df).count(") Exchange") == 2
    classes = brute_force_clusters(tangled)
    representatives = {
        row
        for row, (doc_id, class_id, _) in zip(tangled, classes)
        if doc_id == class_id
    }
    assert_rows(deduped_df, [(*row, *CLASHING_COLUMNS) for row in representatives])


def test_sample_corpus_classes_match_brute_force(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    assert_rows(near_duplicate_classes(spark, small_dir), brute_force_clusters(rows))


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(assign_similarity_classes(documents(spark, [])))


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    # Sets 2k and 2k + 1 have 45 elements each and share 40 of them.
    starts = np.arange(4000) // 2 * 100 + np.arange(4000) % 2 * 5
    elements = mix64((starts[:, None] + np.arange(1, 46)).ravel().astype(np.uint64))
    sketches = chosen_paths.sketch(elements, np.arange(4001) * 45)
    sketches_df = spark.createDataFrame(
        pa.table({"node": range(4000), "sketch": sketches})
    )
    edges = collect_rows(
        chosen_paths.find_candidate_edges(sketches_df, 4000, 0.8, recall)
    )
    assert all(a // 2 == b // 2 for a, b in edges)
    assert len({a // 2 for a, _ in edges}) >= 2000 * (1 - 2 * (1 - recall))


def test_counts_links_in_tight_cluster_without_pairwise_comparison(spark):
    rng = random.Random(2)
    original = random_words(rng, 300)
    rows = [
        (0, n, 2, " ".join(apply_random_edits(rng, original, 1))) for n in range(200)
    ]
    members_df = spark.createDataFrame(
        rows, "cluster long, node long, copies long, text string"
    )
    links_df = count_links(cut_lineage(members_df), SimilarityConfig(), block_texts=10)
    assert_rows(links_df.groupBy("dst", "links").agg(F.count("*")), [(0, 2 * 199, 200)])


def test_connects_loose_cluster_with_linear_edge_count(spark):
    rng = random.Random(3)
    original = random_words(rng, 100)
    # The subclusters differ too much from their shared text to form a core, but are still linked.
    subclusters = [original + random_words(rng, 10) for _ in range(3)]
    rows = [
        (0, n, 1, " ".join(subclusters[n % 3] + random_words(rng, 2)))
        for n in range(600)
    ]
    members_df = spark.createDataFrame(
        rows, "cluster long, node long, copies long, text string"
    )
    edges = collect_rows(
        find_connecting_edges(
            cut_lineage(members_df), SimilarityConfig(), block_texts=20
        )
    )
    assert (
        600 < len(edges) < 4 * 600
        and not find_local_components(600, *np.array(edges).T).any()
    )


def test_rejects_invalid_recall_and_threshold():
    with pytest.raises(ValueError):
        chosen_paths.repetitions_for_recall(recall=1.0, threshold=0.8, depth=4)
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
    assert (
        chosen_paths.repetitions_for_recall(recall=0.999, threshold=1.0, depth=8) == 1
    )

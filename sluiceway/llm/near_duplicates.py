"""N-gram Jaccard similarity self-join and near-duplicate removal.

Exact duplicates are collapsed first. ``chosen_paths`` then finds candidate clusters among the
distinct texts, and ``exact_links`` verifies them against their full shingle sets. There are no
false positives, and each true link is reported with at least the requested recall. A similarity
class is a connected component of linked documents.

Words are split on ASCII whitespace without normalization. A text shorter than the shingle size
forms a single shingle, so null, empty and blank texts are all duplicates of each other. Every row
is treated as a document, even if its id is null or duplicated.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm import chosen_paths
from sluiceway.llm.batches import select_id_and_text, make_text_udf
from sluiceway.llm.cluster import with_shuffle_cleanup
from sluiceway.llm.exact_links import (
    SimilarityConfig,
    find_connecting_edges,
    count_links,
)
from sluiceway.llm.words import WordBatch
from sluiceway.operators.graphs import connected_components, checkpoint_edges
from sluiceway.operators.joins import skew_join
from sluiceway.session import cut_and_measure, cut_lineage, move_to, make_unique_name

DEFAULT_RECALL = 0.999

# Match the type read back from Parquet so that the key needs no cast or extra shuffle.
ROW_KEY_TYPE = "struct<nameless: boolean, doc_id: bigint, digest: binary>"


def assign_similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = DEFAULT_RECALL,
    small_bucket: int = chosen_paths.SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row, based on ``text`` similarity.

    ``class_id`` is the smallest id in the class, and ``n_links`` counts the other rows that meet
    the similarity threshold, including exact duplicates. ``small_bucket`` is the number of texts a
    task compares by brute force; it affects the balance of work, not the recall guarantee.
    """
    doc_digests, distinct_texts, cluster_members = _candidates(
        docs, similarity, recall, small_bucket
    )
    links, _ = checkpoint_edges(
        count_links(cluster_members, similarity, 2 * small_bucket)
    )
    link_counts = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    classified = cut_lineage(
        _with_representatives(distinct_texts, links)
        .join(link_counts, "node", "left")
        .select(
            "digest",
            F.col("keeper.doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
    )
    result = skew_join(doc_digests, classified, ["digest"], "left").drop("digest")
    return move_to(result, docs.sparkSession)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = DEFAULT_RECALL,
    small_bucket: int = chosen_paths.SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each class, preserving all columns."""
    _, distinct_texts, cluster_members = _candidates(
        docs, similarity, recall, small_bucket
    )
    edges, _ = checkpoint_edges(
        find_connecting_edges(cluster_members, similarity, 2 * small_bucket)
    )
    key_col = make_unique_name("row")
    representatives = _with_representatives(distinct_texts, edges).filter(
        F.col("keeper") == F.col("row")
    )
    retained_keys = move_to(
        cut_lineage(representatives.select(F.col("row").alias(key_col))),
        docs.sparkSession,
    )
    keyed_docs = docs.withColumn(key_col, _row_key(_text_digest())).dropDuplicates(
        [key_col]
    )
    return keyed_docs.join(retained_keys, key_col, "left_semi").drop(key_col)


def _text_digest() -> Column:
    return F.unhex(F.md5(F.ifnull(F.make_valid_utf8("text"), F.lit(""))))


def _row_key(digest: Column) -> Column:
    """Build a key that is equal only for duplicate rows and sorts by id with nulls last."""
    return F.struct(F.isnull("doc_id"), "doc_id", digest).cast(ROW_KEY_TYPE)


def _candidates(
    docs: DataFrame, similarity: SimilarityConfig, recall: float, small_bucket: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the row digests, distinct texts and candidate cluster members."""
    docs = with_shuffle_cleanup(select_id_and_text(docs))
    sketch_udf = make_text_udf(
        lambda texts: chosen_paths.sketch(*WordBatch(texts).shingles(similarity.words)),
        pa.binary(),
    )
    sketched_docs = docs.select(
        "doc_id", _text_digest().alias("digest"), sketch_udf("text").alias("sketch")
    )
    doc_digests = cut_lineage(sketched_docs)
    distinct_texts, metrics = cut_and_measure(
        doc_digests.groupBy("digest")
        .agg(
            F.min(_row_key(F.col("digest"))).alias("row"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        texts=F.count("*"),
    )

    edges = chosen_paths.find_candidate_edges(
        distinct_texts, metrics["texts"], similarity.threshold, recall, small_bucket
    )
    clusters = connected_components(checkpoint_edges(edges)[0]).withColumnRenamed(
        "component", "cluster"
    )
    cluster_members = (
        docs.select(_row_key(_text_digest()).alias("row"), "text")
        .join(
            distinct_texts.select("node", "row", "copies").join(clusters, "node"), "row"
        )
        .dropDuplicates(["row"])
        .drop("row")
    )
    return (
        doc_digests.drop("sketch"),
        distinct_texts.drop("sketch"),
        cut_lineage(cluster_members),
    )


def _with_representatives(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``keeper``, the minimum ``row`` key in each text's connected component."""
    components = cut_lineage(
        connected_components(edges).join(texts.select("node", "row"), "node")
    )
    representatives = components.groupBy("component").agg(F.min("row").alias("keeper"))
    assignments = skew_join(components, representatives, ["component"], "left").select(
        "node", "keeper"
    )
    return texts.join(assignments, "node", "left").withColumn(
        "keeper", F.coalesce("keeper", "row")
    )

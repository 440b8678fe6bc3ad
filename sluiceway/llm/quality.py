"""Select high-quality documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two hashed bag-of-n-grams models describe the target text and the raw corpus. A document's
importance weight is the ratio of its probabilities under these models, computed over the full text
and normalized to a fixed passage length to avoid length bias. Adding Gumbel noise to the log
weights and keeping the top k samples k documents in proportion to their weights, without
replacement.

The features are unigrams and bigrams, where a token is a word or a run of punctuation. A token
equal to its predecessor is replaced with the ``DITTO`` sentinel, so consecutive repeats produce
the same feature regardless of the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    select_id_and_text,
    chunk_batches,
    run_start_mask,
    make_text_udf,
)
from sluiceway.llm.cluster import share
from sluiceway.llm.words import GOLDEN_GAMMA, SPLIT_PUNCTUATION, WordBatch, mix64
from sluiceway.session import cut_and_measure

BUCKETS = 1 << 14

# The target model is fitted on at most this many documents, whose ids are broadcast.
MAX_TARGET_DOCS = 200_000

# Pseudocount added to each bucket of both models, on the scale of the target text. Sparse buckets
# get a ratio near 1, and an empty target gives exactly 1.
SMOOTHING = 2.0

PASSAGE_TOKENS = 128

# The default sample size is the number of documents whose target-to-raw log-likelihood ratio is at
# least -TOLERANCE, in nats per n-gram. With a small target set, good text scores slightly below 0,
# whereas low-quality text scores around -1.
TOLERANCE = 0.4

DITTO, TEXT_START = 1, 2

# Number of histogram bins per pass when searching for the k-th largest key.
HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class ResamplingResult:
    """Importance weights and the threshold that defines the sample.

    ``weights`` holds each document's ``doc_id``, ``log_weight`` and ``key``. ``key_of_row``
    computes the same key from a row's ``doc_id`` and ``text``. A document is sampled if its key is
    at least ``threshold``.
    """

    weights: DataFrame
    key_of_row: Column
    threshold: float

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``key`` and ``keep`` for every document."""
        return self.weights.withColumn("keep", self._admits(F.col("key")))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all columns, recomputing scores to avoid a shuffle."""
        return docs.filter(self._admits(self.key_of_row))

    def _admits(self, key: Column) -> Column:
        return F.coalesce(key >= self.threshold, F.lit(False))


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    num_buckets: int = BUCKETS,
    max_target_docs: int = MAX_TARGET_DOCS,
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target text to all of ``docs``.

    The target set is the documents whose ``doc_id`` is in ``target_ids``, randomly downsampled to
    at most ``max_target_docs``. Counts for both models are computed in a single scan.
    """
    randomized_ids = (
        target_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    sampled_ids = F.broadcast(
        randomized_ids.limit(max_target_docs).withColumn("target", F.lit(True))
    )
    flagged_docs = select_id_and_text(docs).join(sampled_ids, "doc_id", "left")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_buckets, np.int64)
        for chunk in chunk_batches(batches):
            words = WordBatch(chunk["text"], SPLIT_PUNCTUATION)
            is_target = chunk["target"].is_valid().to_numpy(zero_copy_only=False)
            bucket_offsets = np.repeat(is_target * num_buckets, words.counts)
            for bucket_ids in _hash_ngrams_to_buckets(words, num_buckets):
                counts += np.bincount(
                    bucket_ids + bucket_offsets, minlength=2 * num_buckets
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    partial_counts = flagged_docs.select("text", "target").mapInArrow(
        count_ngrams, "cell long, n long"
    )
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * num_buckets)
    counts[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    non_target_counts, target_counts = counts.reshape(2, num_buckets)
    scaled_raw_counts = (
        (non_target_counts + target_counts) * target_counts.sum() / max(counts.sum(), 1)
    )
    return np.log((target_counts + SMOOTHING) / (scaled_raw_counts + SMOOTHING))


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    size: int | None = None,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> ResamplingResult:
    """Compute importance weights from each full ``text`` and sample ``size`` documents.

    By default the size is the number of documents within ``tolerance``, so that the sample is as
    large as the target-like part of the corpus.

    A null, empty or blank text has a null weight and is never sampled. The noise depends only on
    ``seed`` and ``doc_id``, even for null ids. Duplicate rows therefore tie, and all rows tied at
    the threshold are kept.
    """
    broadcast_ratios = share(docs.sparkSession, log_ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        ratios = broadcast_ratios.value
        words = WordBatch(texts, SPLIT_PUNCTUATION)
        unigrams, bigrams = _hash_ngrams_to_buckets(words, len(ratios))
        row_indices = np.repeat(np.arange(len(texts)), words.counts)
        log_ratio_sums = np.bincount(
            row_indices, ratios[unigrams] + ratios[bigrams], len(texts)
        )
        mean_log_ratios = log_ratio_sums / np.maximum(words.counts, 1)
        return pa.array(PASSAGE_TOKENS * mean_log_ratios, mask=words.counts == 0)

    log_weight = make_text_udf(compute_log_weights, pa.float64())("text")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    gumbel_noise = -F.log(-F.log(uniform))
    weighted_docs = docs.select("doc_id", log_weight.alias("log_weight"))
    log_weight_col = F.col("log_weight")
    weights, metrics = cut_and_measure(
        weighted_docs.withColumn("key", log_weight_col + gumbel_noise),
        alike=F.count_if(log_weight_col >= -tolerance * 2 * PASSAGE_TOKENS),
        count=F.count("key"),
        low=F.min("key"),
        high=F.max("key"),
    )
    size = min(metrics["alike"] if size is None else size, metrics["count"])
    threshold = (
        _find_kth_largest(weights, size, metrics["low"], metrics["high"])
        if size
        else math.inf
    )
    return ResamplingResult(weights, log_weight + gumbel_noise, threshold)


def _hash_ngrams_to_buckets(
    words: WordBatch, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids of each token's unigram and of the bigram ending at that token."""
    doc_starts = words.offsets[:-1][words.counts > 0]
    is_run_start = run_start_mask(words.hashes)
    is_run_start[doc_starts] = True
    tokens = np.where(is_run_start, words.hashes, DITTO)
    previous_tokens = np.roll(tokens, 1)
    previous_tokens[doc_starts] = TEXT_START
    bigrams = mix64(previous_tokens * GOLDEN_GAMMA + tokens)
    return tuple(
        ((hashes >> 32) * num_buckets >> 32).view(np.int64)
        for hashes in (tokens, bigrams)
    )


def _find_kth_largest(weights: DataFrame, k: int, low: float, high: float) -> float:
    """Find the exact ``k``-th largest ``key`` without sorting, narrowing to one bin per pass."""
    key = F.col("key")
    while low < high:
        histogram = (
            weights.filter(key.between(low, high))
            .groupBy(F.floor((key - low) / (high - low) * HISTOGRAM_BINS))
            .agg(F.min(key), F.max(key), F.count(key))
        )
        for _, low, high, count in sorted(histogram.collect(), reverse=True):
            if k <= count:
                break
            k -= count
    return low

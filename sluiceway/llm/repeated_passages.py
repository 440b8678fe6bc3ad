"""Deduplicate long passages across documents using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into it by a common offset smaller than the period (Burkhardt and Kärkkäinen, 2003). Any two copies
of a window therefore share a shorter anchor n-gram at cover positions, regardless of alignment.
For 50-word windows, 20-word anchors are hashed at only 6 of every 31 positions.

1. Group anchors by hash to find those that occur in multiple documents.
2. Extend each shared anchor to the windows that contain it, and group those windows by hash to
   find the ones that also occur in an earlier document.
3. Remove the words covered by the duplicate windows.

Each occurrence is compared only with the first document in its group, never pairwise. Tasks
resolve duplicates within their own partition locally, so a passage found in millions of documents
adds only about one row per task to its group. The texts are shuffled once for all three steps.
N-grams are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    select_id_and_text,
    pack_binary_column,
    chunk_batches,
    run_start_mask,
)
from sluiceway.llm.words import GOLDEN_GAMMA, NGrams, WordBatch

WINDOW_WORDS = 50

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Size limit for the per-task cache of hashes seen in at least two documents.
MAX_CACHED_HASHES = 1 << 18

# ``place`` is encoded as variant * VARIANT + word position, where variant is the rank of the text
# among those with the same doc_id.
VARIANT = 1 << 32

OCCURRENCES_SCHEMA = "key long, doc_id long, place long, settled boolean"
TRIMMED_SCHEMA = """doc_id long, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>, text string"""


def deduplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every span of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are matched against the original input.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges, and ``text``, the
    remaining words joined by single spaces. A null text has no words. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(2 * window // 3, 1)
    )
    doc_id = F.col("doc_id")
    texts = select_id_and_text(docs)
    variant = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    ranked_docs = (
        texts.filter(doc_id.isNotNull())
        .repartition("doc_id")
        .withColumn("variant", variant)
    )

    def join_match_positions(occurrences: DataFrame) -> DataFrame:
        positions = F.collect_list("place").alias("places")
        matches = occurrences.filter("hit").groupBy("doc_id").agg(positions)
        return ranked_docs.join(matches, "doc_id", "left").sortWithinPartitions(
            "doc_id"
        )

    key_window = Window.partitionBy("key")
    min_doc_id = F.min(doc_id).over(key_window)
    max_doc_id = F.max(doc_id).over(key_window)
    anchors = ranked_docs.mapInArrow(
        partial(_emit_anchor_occurrences, window=window, period=period),
        OCCURRENCES_SCHEMA,
    )
    anchored_docs = join_match_positions(
        anchors.withColumn("hit", F.col("settled") | (min_doc_id < max_doc_id))
    )
    windows = anchored_docs.mapInArrow(
        partial(_extend_anchor_matches, window=window, period=period),
        OCCURRENCES_SCHEMA,
    )
    flagged_docs = join_match_positions(
        windows.withColumn("hit", F.col("settled") | (min_doc_id < doc_id))
    )
    all_docs = flagged_docs.unionByName(
        texts.filter(doc_id.isNull()), allowMissingColumns=True
    )
    return all_docs.mapInArrow(
        partial(_remove_duplicate_windows, window=window), TRIMMED_SCHEMA
    )


class _LocalDuplicateResolver:
    """Resolves duplicate hashes within one task. Input must be sorted by ascending ``doc_id``."""

    def __init__(self, first_too: bool) -> None:
        self._first_too = first_too
        self._repeated = np.zeros(0, np.int64)

    def occurrences(self, chunk: pa.RecordBatch, ngrams: NGrams) -> pa.RecordBatch:
        """Return one row per hash and text; ``key`` is the hash only in its first local document."""
        order = np.argsort(keys := ngrams.hashes.view(np.int64), kind="stable")
        order = order[run_start_mask(keys[order], ngrams.rows[order])]
        keys, rows = keys[order], ngrams.rows[order]
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        group_starts = np.flatnonzero(run_start_mask(keys))
        group_sizes = np.diff(group_starts, append=len(keys))
        min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes)
        max_doc_ids = np.repeat(np.maximum.reduceat(doc_ids, group_starts), group_sizes)
        is_cached = pc.is_in(keys, pa.array(self._repeated)).to_numpy(
            zero_copy_only=False
        )
        is_duplicate = is_cached | (doc_ids > min_doc_ids)
        new_duplicates = keys[
            group_starts[((min_doc_ids < max_doc_ids) & ~is_cached)[group_starts]]
        ]
        self._repeated = np.concatenate([self._repeated, new_duplicates])[
            -MAX_CACHED_HASHES:
        ]
        variants = chunk["variant"].to_numpy().astype(np.int64)[rows]
        return pa.record_batch(
            {
                "key": np.where(is_duplicate, doc_ids, keys),
                "doc_id": doc_ids,
                "place": variants * VARIANT + ngrams.positions[order],
                "settled": is_duplicate
                | ((min_doc_ids < max_doc_ids) & self._first_too),
            }
        )


def _select_anchor_ngrams(words: WordBatch, window: int, period: int) -> NGrams:
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    return words.grams(window - period + 1, in_cover[words.positions() % period])


def _emit_anchor_occurrences(
    batches: Iterator[pa.RecordBatch], window: int, period: int
) -> Iterator[pa.RecordBatch]:
    resolver = _LocalDuplicateResolver(first_too=True)
    for chunk in chunk_batches(batches):
        yield resolver.occurrences(
            chunk, _select_anchor_ngrams(WordBatch(chunk["text"]), window, period)
        )


def _extend_anchor_matches(
    batches: Iterator[pa.RecordBatch], window: int, period: int
) -> Iterator[pa.RecordBatch]:
    resolver = _LocalDuplicateResolver(first_too=False)
    for chunk in chunk_batches(
        batch.filter(batch["places"].is_valid()) for batch in batches
    ):
        words = WordBatch(chunk["text"])
        candidate_mask = _build_match_mask(
            chunk, words, _select_anchor_ngrams(words, window, period), 1 - period, 1
        )
        yield resolver.occurrences(chunk, words.grams(window, candidate_mask))


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = WordBatch(chunk["text"])
        has_matches = chunk["places"].is_valid().to_numpy(zero_copy_only=False)
        windows = words.grams(window, np.repeat(has_matches, words.counts))
        is_removed = _build_match_mask(chunk, words, windows, 0, window)
        retained_indices = np.flatnonzero(~is_removed)
        retained_offsets = np.searchsorted(retained_indices, words.offsets)
        bounds = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
        word_lists = pa.ListArray.from_arrays(
            retained_offsets,
            pack_binary_column(words.data, bounds).take(2 * retained_indices),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "removed": _mask_to_word_ranges(words, np.flatnonzero(is_removed)),
                "text": pc.binary_join(word_lists, b" ").cast(pa.string()),
            }
        )


def _build_match_mask(
    chunk: pa.RecordBatch, words: WordBatch, ngrams: NGrams, start: int, stop: int
) -> np.ndarray:
    """Return a mask of the words at offsets ``[start, stop)`` from a matched n-gram's first word.

    Each entry in ``places`` matches the n-gram at that position and all identical ``ngrams`` in
    the same text.
    """
    rows = pc.list_parent_indices(chunk["places"]).to_numpy()
    variants, positions = np.divmod(
        pc.list_flatten(chunk["places"]).to_numpy(), VARIANT
    )
    is_same_variant = variants == chunk["variant"].fill_null(0).to_numpy()[rows]
    text_starts, size = words.offsets[ngrams.rows], len(words.hashes) + 1
    is_match_start = (
        np.bincount((words.offsets[rows] + positions)[is_same_variant], minlength=size)
        > 0
    )
    ngram_keys = ngrams.hashes + ngrams.rows.astype(np.uint64) * GOLDEN_GAMMA
    is_match = pc.is_in(
        ngram_keys, pa.array(ngram_keys[is_match_start[text_starts + ngrams.positions]])
    )
    text_starts, positions = (
        values[pc.indices_nonzero(is_match)]
        for values in (text_starts, ngrams.positions)
    )
    start_counts = np.bincount(
        text_starts + np.maximum(positions + start, 0), minlength=size
    )
    end_counts = np.bincount(text_starts + positions + stop, minlength=size)
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _mask_to_word_ranges(words: WordBatch, word_indices: np.ndarray) -> pa.Array:
    """Merge consecutive word indices into ``[start, end)`` ranges for each text."""
    rows = np.searchsorted(words.offsets, word_indices, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(rows, word_indices - np.arange(len(word_indices)))
    )
    starts = word_indices[run_starts] - words.offsets[rows[run_starts]]
    ends = starts + np.diff(run_starts, append=len(word_indices))
    ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(word_indices[run_starts], words.offsets), ranges
    )

"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training aggregates the n-gram counts of labelled texts map-side, so only the counts are shuffled.
For inference, the log-probability matrix is broadcast, and each batch is scored by multiplying its
sparse n-gram count matrix by that matrix. Neither step shuffles the text itself.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    lengths_to_offsets,
    chunk_batches,
    make_text_udf,
    unpack_binary_column,
)
from sluiceway.llm.cluster import share

UNDETERMINED = "und"
LONGEST_GRAM = 4
BUCKET_BITS = 16

# Maximum model size (languages x buckets), which limits the broadcast to 128 MiB.
MAX_MODEL_CELLS = 1 << 25

# 2^32 divided by the golden ratio, for multiplicative hashing.
MULTIPLIER = 0x9E3779B1

# Sentinel bucket that stores a language's document count alongside its n-gram counts.
TEXT_COUNT = -1

PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_probabilities`` has a row per language and a column per bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    grams: CharNgramHasher

    def predict(self, texts: pa.Array) -> pa.Array:
        letters, offsets = self.grams.letters(texts)
        is_scorable = (np.diff(offsets) > 1) & bool(self.languages)
        best_idx = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if is_scorable.any():
            log_scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
            for buckets in self.grams.buckets(letters, offsets):
                for lang_scores, weights in zip(log_scores, self.log_probabilities):
                    lang_scores += np.add.reduceat(
                        weights[buckets], offsets[:-1], dtype=np.float64
                    )
            best_idx = log_scores.argmax(axis=0)
            scores = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(is_scorable, best_idx + 1, 0)
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores * is_scorable)], type=PREDICTION
        )


class CharNgramHasher:
    """Hashes character n-grams of length 1 to ``max_n`` into ``2 ** bits`` buckets."""

    def __init__(self, max_n: int, bits: int) -> None:
        self.longest = max_n
        self.bits = bits
        self.size = 1 << bits
        self._is_letter = np.packbits(
            np.strings.isalpha(
                np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
            )
        )

    def letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercase code points and offsets, with one space around each run of letters."""
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast("string"), " ", ""
        )
        code_points = np.frombuffer(
            unpack_binary_column(padded)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        is_letter = np.unpackbits(self._is_letter).view(bool)[code_points]
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        keep_idx = np.flatnonzero(keep_mask)
        return np.where(is_letter, code_points, ord(" "))[keep_idx], np.searchsorted(
            keep_idx, offsets
        )

    def buckets(self, letters: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the bucket of the n-gram starting at each position.

        N-grams that cross a text boundary are assigned to the sentinel bucket ``size``.
        """
        hashes = np.zeros(len(letters), np.uint32)
        for shift in range(min(self.longest, len(letters))):
            hashes = ((hashes ^ hashes >> 15) + np.roll(letters, -shift)) * MULTIPLIER
            buckets = (hashes >> 32 - self.bits).astype(np.intp)
            for from_end in range(1, shift + 1):
                buckets[np.maximum(offsets[1:] - from_end, offsets[:-1])] = self.size
            yield buckets


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = LONGEST_GRAM,
    bucket_bits: int = BUCKET_BITS,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. If no rows qualify, the model has no languages.
    """
    hasher = CharNgramHasher(max_ngram_length, bucket_bits)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(hasher.size + 1, np.int64))
        n_texts = Counter()
        for chunk in chunk_batches(batches):
            for language in chunk["lang"].unique().to_pylist():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                n_texts[language] += len(texts)
                for buckets in hasher.buckets(*hasher.letters(texts)):
                    counts[language] += np.bincount(buckets, minlength=hasher.size + 1)
        for language, row in counts.items():
            row[TEXT_COUNT] = n_texts[language]
            used_buckets = np.append(np.flatnonzero(row[:-1]), TEXT_COUNT)
            labels = pa.repeat(language, len(used_buckets))
            yield pa.record_batch(
                {"lang": labels, "bucket": used_buckets, "n": row[used_buckets]}
            )

    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts_df = (
        labelled.select("lang", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("cells"))
    )
    max_languages = MAX_MODEL_CELLS // hasher.size
    counts_table = counts_df.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(counts_table) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    counts = np.zeros((len(counts_table), hasher.size + 1))
    for row, cells in zip(counts, counts_table["cells"]):
        row[cells.values.field("bucket").to_numpy()] = cells.values.field(
            "n"
        ).to_numpy()
    smoothed = counts[:, :-1] + smoothing
    weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(
        languages=tuple(counts_table["lang"].to_pylist()),
        log_priors=np.log(counts[:, TEXT_COUNT] / counts[:, TEXT_COUNT].sum()),
        log_probabilities=np.pad(weights, [(0, 0), (0, 1)]),
        grams=hasher,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically by language name.
    """
    broadcast_model = share(docs.sparkSession, model)
    prediction = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts), PREDICTION
    )("text")
    return docs.withColumns({name: prediction[name] for name in PREDICTION.names})

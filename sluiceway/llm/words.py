"""Split a batch of texts into words and compute word and n-gram hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from sluiceway.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    unpack_binary_column,
)

GAP, LETTER, SYMBOL = 0, 1, 2


def _build_byte_classes(punctuation: int) -> bytes:
    char_classes = dict.fromkeys(string.whitespace, GAP) | dict.fromkeys(
        string.punctuation, punctuation
    )
    return bytes(char_classes.get(chr(byte), LETTER) for byte in range(256))


# A word is a maximal run of bytes of the same class, excluding GAP.
SPLIT_ON_WHITESPACE = _build_byte_classes(punctuation=LETTER)
SPLIT_PUNCTUATION = _build_byte_classes(punctuation=SYMBOL)
DROP_PUNCTUATION = _build_byte_classes(punctuation=GAP)

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Words up to this length use vectorized hashing in 8-byte blocks; longer ones are hashed in a loop.
VECTOR_WORD_BYTES = 64
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31


class RollingHash:
    """Computes the Karp-Rabin hash of any contiguous slice of ``values`` in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), GOLDEN_GAMMA, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(values) + 1, pow(GOLDEN_GAMMA, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]


@dataclass(frozen=True)
class NGrams:
    """Word n-grams in a batch, each with its hash, row index and word position within the text."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray


class WordBatch:
    """The words of a batch of texts, stored in flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``r`` contains the words from ``offsets[r]``
    to ``offsets[r + 1]`` (exclusive).
    """

    def __init__(
        self, texts: pa.Array, class_table: bytes = SPLIT_ON_WHITESPACE
    ) -> None:
        self.data, text_offsets = unpack_binary_column(texts)
        padded = self.data.tobytes() + bytes(8)
        byte_classes = np.frombuffer(
            padded.translate(class_table), np.uint8, len(self.data)
        )
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != GAP)
        self.starts = boundaries[word_indices]
        self.ends = boundaries[word_indices + 1]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = _hash_spans(padded, self.starts, self.ends - self.starts)

    def of(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at ``row``."""
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def positions(self) -> np.ndarray:
        """Return each word's position within its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def grams(self, n: int, start_mask: np.ndarray | None = None) -> NGrams:
        """Return each text's n-grams, optionally only those starting where ``start_mask`` is set."""
        starts = concat_ranges(self.offsets[:-1], np.maximum(self.counts - n + 1, 0))
        if start_mask is not None:
            starts = starts[start_mask[starts]]
        ngram_counts = np.diff(np.searchsorted(starts, self.offsets))
        rows = np.repeat(np.arange(len(self.counts)), ngram_counts)
        return NGrams(
            RollingHash(self.hashes).at(starts, n), rows, starts - self.offsets[rows]
        )

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixed hashes of all ``n``-word shingles and their per-text offsets.

        A text with fewer than ``n`` words produces a single shingle.
        """
        counts = np.maximum(self.counts - n + 1, 1)
        lengths = np.repeat(np.minimum(self.counts, n), counts)
        hashes = RollingHash(self.hashes).at(
            concat_ranges(self.offsets[:-1], counts), lengths
        )
        return mix64(hashes + GOLDEN_GAMMA), lengths_to_offsets(counts)


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    seeds = lengths.astype(np.uint64) * GOLDEN_GAMMA
    hashes = mix64(
        seeds + (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, VECTOR_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + blocks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            padded[starts[index] : starts[index] + lengths[index]]
        )
    return hashes

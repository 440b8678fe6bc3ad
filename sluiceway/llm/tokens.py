"""Encode texts as token ids using a pretrained vocabulary from the ``tokenizers`` library.

Throughout this package, an ``ids`` column is a binary column of little-endian unsigned 32-bit
integers, which ``numpy.frombuffer(ids, "<u4")`` reads without copying.
"""

from __future__ import annotations

import os
from array import array
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sluiceway.llm.batches import pack_binary_column, unpack_binary_column
from sluiceway.llm.cluster import share

# Larger chunks contain more repeated words, so they gain more from deduplication.
TOKENIZING_BYTES = 4 << 20

# Limits for the per-worker token id cache: number of words and bytes per word.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_WORD_BYTES = 48
WORDS_PER_CALL = 64

IS_WORD_END = bytes(byte in b" \n.,;:!?" for byte in range(256))
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Per-word encoding is enabled only if it gives the same ids as whole-text encoding on this text.
PROBE = "It's  a test, of the U.S.A.:\n\n 12 345 é. \t naïve ΟΔΟΣ 日本 語 ends.\nNo?\n\nYes! \n x "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast a vocabulary to the executors. Each worker reuses one ``Encoder`` across tasks."""
    return share(spark, Encoder(Path(path).read_text("utf-8"), end_id))


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    In byte-level and word-level vocabularies, a token never spans a word and the space or
    punctuation after it. Texts are split at those boundaries so that each distinct word is
    tokenized only once.
    """

    def __init__(self, vocabulary: str, end_id: int) -> None:
        self._vocabulary = vocabulary
        self._end_id = end_id
        self._tokenizer: Tokenizer | None = None
        self._by_word = True
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if self._tokenizer is None:
            self._load()
        token_ids, offsets = self._without_end_ids(texts)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> None:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(self._vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids, _ = self._without_end_ids(pa.array([PROBE]))
        self._by_word = [per_word_ids.tobytes()] == self._ask([PROBE.encode()])

    def _without_end_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_binary_column(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_boundaries(data, starts_text=is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary_column(data, boundaries).dictionary_encode()
        encoded_words = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, offsets = unpack_binary_column(
            pa.array(encoded_words, pa.large_binary()).take(words.indices), np.uint32
        )
        return token_ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        if len(cache) > REMEMBERED_WORDS:
            # Evict the newest entries first, since words first seen late tend to be the rarest.
            for _ in range(len(cache) - REMEMBERED_WORDS * 3 // 4):
                cache.popitem()
        encoded_words = list(map(cache.get, words))
        cache_misses = [
            index for index, token_ids in enumerate(encoded_words) if token_ids is None
        ]
        for indices in batched(cache_misses, WORDS_PER_CALL):
            for index, token_ids in zip(
                indices, self._ask([words[index] for index in indices])
            ):
                encoded_words[index] = token_ids
                if len(words[index]) <= REMEMBERED_WORD_BYTES:
                    cache[words[index]] = token_ids
        return encoded_words

    def _ask(self, words: list[bytes]) -> list[bytes]:
        texts = list(map(bytes.decode, words))
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _find_word_boundaries(data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
    """Return the byte offsets in UTF-8 texts that no token can span, regardless of context.

    Boundaries fall before a space not preceded by whitespace, between a letter and punctuation or
    a newline, and on both sides of a newline followed by a letter. Non-ASCII whitespace starts with
    C2 (two bytes) or E1 to E3 (three bytes), and C3 starts a letter unless followed by 97 or B7.
    """
    is_delimiter = np.frombuffer(data[3:-1].tobytes().translate(IS_WORD_END), bool)
    positions = np.flatnonzero(is_delimiter) + 3
    prev3, prev2, prev1, current = (data[positions - lag] for lag in (3, 2, 1, 0))
    after_whitespace = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = IS_ASCII_LETTER[prev1] | ((prev2 == 0xC3) & (prev1 | 0x20 != 0xB7))
    before_letter = (
        IS_ASCII_LETTER[data[positions + 1]] | (data[positions + 1] == 0xC3)
    ) & ~starts_text[positions + 1]
    newline_before_letter = (current == ord("\n")) & before_letter
    split_before = (
        after_letter
        | newline_before_letter
        | ((current == ord(" ")) & ~after_whitespace)
    )
    return np.concatenate(
        [positions[split_before], positions[newline_before_letter] + 1]
    )

"""Lempel-Ziv phrase fingerprints (based on Raff and Nicholas, 2017).

Texts are parsed with LZ78: each phrase is the shortest prefix of the remaining text that is not yet
in the dictionary. Texts that compress well together share many phrases, so the Jaccard similarity
of their dictionaries is a proxy for compression distance. A fingerprint is a bottom-k sketch of the
phrase hashes, from which that similarity can be estimated without the original texts.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import lengths_to_offsets, run_start_mask
from sluiceway.llm.words import GOLDEN_GAMMA, RollingHash, mix64

SIGNATURE_HASHES = 256


def add_fingerprints(
    docs: DataFrame, size: int = SIGNATURE_HASHES, **texts: str
) -> DataFrame:
    """Add a fingerprint column per ``output_col="input_col"`` (default: ``fingerprint="text"``).

    A fingerprint is a hex string of up to ``size`` 32-bit hashes in ascending order. Null and empty
    texts produce an empty string. Identical texts have identical fingerprints and are parsed only
    once per batch, even across columns.
    """
    texts = texts or {"fingerprint": "text"}

    @F.arrow_udf("array<string>")
    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        parser = PhraseParser()
        cache: dict[bytes, str] = {}

        def get_fingerprint(text: str) -> str:
            digest = xxhash.xxh3_128_digest(text.encode())
            if digest not in cache:
                cache[digest] = parser.parse(text).signature(size)
            return cache[digest]

        rows = [
            [get_fingerprint(text.as_py() or "") for text in row]
            for row in zip(*columns)
        ]
        return pa.array(rows, pa.list_(pa.string()))

    fingerprints = compute_fingerprints(*map(F.make_valid_utf8, texts.values()))
    return docs.withColumns(
        {name: fingerprints[index] for index, name in enumerate(texts)}
    )


def estimate_jaccard(
    left_col: Column, right_col: Column, size: int = SIGNATURE_HASHES
) -> Column:
    """Estimate phrase-set Jaccard similarity from two fingerprints built with ``size``.

    The estimate is the fraction of the union's ``size`` smallest hashes present in both, and is
    exact for short texts. Returns 1 for two empty texts and null if either fingerprint is null.
    """

    def estimate_pair(left: pa.StringScalar, right: pa.StringScalar) -> float | None:
        if not (left.is_valid and right.is_valid):
            return None
        hashes = np.frombuffer(
            bytes.fromhex(left.as_py() + right.as_py()), ">u4"
        ).astype(np.uint32)
        hashes.sort()
        counts = np.bincount(np.cumsum(run_start_mask(hashes)))[1 : size + 1]
        return np.count_nonzero(counts > 1) / len(counts) if len(counts) else 1.0

    @F.arrow_udf("double")
    def estimate_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(estimate_pair, left, right), pa.float64())

    return estimate_batch(left_col, right_col)


class PhraseParser:
    """Incremental LZ78 parser. ``phrases`` holds the last parsed text's dictionary, in order.

    Phrases are reused when a text shares a prefix with the previous one, as revisions often do.
    """

    def __init__(self) -> None:
        self.phrases: dict[str, None] = {}
        self._points = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def parse(self, text: str) -> PhraseParser:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        mismatches = np.append(
            code_points[: len(self._points)] != self._points[: len(code_points)], True
        )
        n_shared = np.searchsorted(self._offsets, mismatches.argmax(), "right") - 1
        phrases = dict.fromkeys(islice(self.phrases, n_shared))
        phrase = ""
        for character in text[self._offsets[n_shared] :]:
            phrase += character
            if phrase not in phrases:
                phrases[phrase] = None
                phrase = ""
        self.phrases, self._points = phrases, code_points
        self._offsets = lengths_to_offsets(
            np.fromiter(map(len, phrases), np.int64, len(phrases))
        )
        return self

    def signature(self, size: int) -> str:
        hasher = RollingHash(mix64(self._points + np.uint64(GOLDEN_GAMMA)))
        hashes = mix64(hasher.at(self._offsets[:-1], np.diff(self._offsets))).astype(
            np.uint32
        )
        hashes.sort()
        return hashes[run_start_mask(hashes)][:size].astype(">u4").tobytes().hex()

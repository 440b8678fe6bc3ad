"""Detect benchmark contamination in documents with greedy string tiling (Wise, 1993).

Texts are lowercased, stripped of punctuation and split into words. A seed is an n-gram of
``min_match`` words shared by a document and an item. A pair is a candidate only if its seeds could
cover enough of the item. Tiling then repeatedly marks the longest common span of unmarked words,
down to ``min_match`` words. Tiles can occur anywhere in the document and in any order, so an item
is detected even if its passages were reordered or spread out. Only words covered by an item's seeds
are tiled, so a document containing an entire benchmark is not rescanned for every item.

A benchmark up to ``broadcast_bytes`` is broadcast as a seed index, and the corpus is scanned once
without a shuffle. A larger one is joined to the corpus on seed hashes. Both give the same result.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    chunk_batches,
    concat_ranges,
    run_start_mask,
    to_spark_schema,
    make_text_udf,
)
from sluiceway.llm.cluster import share
from sluiceway.llm.words import DROP_PUNCTUATION, RollingHash, WordBatch
from sluiceway.operators.joins import skew_join
from sluiceway.session import cut_lineage, make_unique_name

# In each Python worker, the index uses about six times as much memory as the benchmark text.
BROADCAST_BYTES = 16 << 20
FILTER_BITS = 22

# In the join path, a document's candidate items are grouped into bundles of up to about this size.
BUNDLE_BYTES = 8 << 20

# Seeds occurring in more items than this are hot keys, excluded from the join where possible.
STOCK_PHRASE_ITEMS = 16

# Sentinel hash that replaces the words omitted from an excerpt.
ELLIPSIS = 0

# Non-ASCII punctuation and whitespace from the Latin-1, General Punctuation and CJK blocks.
WIDE_PUNCTUATION = r"[\xA0-\xA9\xAB-\xB1\xB7\xBB\xBF\x{2000}-\x{206F}\x{3000}-\x{3003}]"

TILE = pa.struct(dict.fromkeys(["item_word", "doc_word", "length"], pa.int32()))
LEAK = pa.struct(
    {"coverage": pa.float64(), "item_id": pa.int64(), "tiles": pa.list_(TILE)}
)

Numbers = int | np.ndarray | Column
Tile = tuple[int, int, int]
Leak = tuple[float, int | None, list[Tile]]


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for reporting a benchmark item as leaked.

    An item is reported if tiles of at least ``min_match`` words cover ``min_coverage`` of it, or if
    any single tile has at least ``long_match`` words, regardless of the item's length.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_match: int = 13

    def leaks(
        self, items: Iterable[tuple[int | None, np.ndarray]], doc: np.ndarray
    ) -> list[Leak]:
        """Return the leaks in ``doc``, given ``items`` as (id, word hashes) pairs."""
        indexed_doc = SeedIndexedText(doc, self.min_match)
        matches = []
        for item_id, item in items:
            tiles = indexed_doc.tiles(item)
            lengths = [length for *_, length in tiles]
            coverage = sum(lengths) / len(item)
            if (
                coverage >= self.min_coverage
                or max(lengths, default=0) >= self.long_match
            ):
                matches.append((coverage, item_id, tiles))
        return matches

    def could_leak(
        self, size: Numbers, n_seeds: Numbers, assumed_words: Numbers = 0
    ) -> Numbers:
        """Return whether an item of ``size`` words could reach either leak threshold.

        The bound uses ``n_seeds`` shared seeds plus ``assumed_words`` words assumed to match.
        """
        could_cover = (
            n_seeds * self.min_match + assumed_words
        ) / size >= self.min_coverage
        return could_cover | (
            n_seeds + self.min_match - 1 + assumed_words >= self.long_match
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
    output_col: str = "leaks",
) -> DataFrame:
    """Add ``output_col``, listing the ``benchmark`` items (``item_id``, ``text``) in ``text``.

    Each leak has a ``coverage``, ``item_id`` and ``tiles`` (item word offset, document word offset,
    length). Leaks are sorted by ascending coverage. Null or empty texts and items with fewer than
    ``min_match`` words never match. Duplicate items are reported once.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter(F.length("text") > 0).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    if n_bytes > broadcast_bytes:
        return _join_on_seeds(
            docs, items, -(-n_bytes // BUNDLE_BYTES), config, output_col
        )
    index = share(docs.sparkSession, _SeedIndex(items.toArrow(), config))
    leaks = make_text_udf(lambda texts: index.value.leaks(texts), pa.list_(LEAK))(
        "text"
    )
    return docs.withColumn(output_col, F.sort_array(leaks))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving the input schema."""
    leaks_col = make_unique_name("leaks")
    annotated_df = find_leaks(docs, benchmark, config, broadcast_bytes, leaks_col)
    return annotated_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Return the tiles of two word hash sequences, ordered longest first, then leftmost first.

    The longest unmarked common span is found by binary search on its length using Karp-Rabin
    hashes, so the running time stays near linear even when both texts repeat a single word.
    """
    item_words = _UnmarkedWords(item)
    doc_words = _UnmarkedWords(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while max_length >= min_match and item_words.shares_run(doc_words, min_match):
        length = (
            max_length if item_words.shares_run(doc_words, max_length) else min_match
        )
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if item_words.shares_run(doc_words, mid):
                length = mid
            else:
                max_length = mid - 1
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item_words.runs(
            length
        ), doc_words.runs(length)
        starts_by_hash = defaultdict(deque)
        for index in np.flatnonzero(np.isin(doc_hashes, item_hashes)):
            starts_by_hash[int(doc_hashes[index])].append(int(doc_starts[index]))
        for item_start, span_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            while starts_by_hash.get(span_hash) and item_words.is_free(
                item_start, length
            ):
                if doc_words.is_free(
                    doc_start := starts_by_hash[span_hash].popleft(), length
                ):
                    item_words.mark(item_start, length)
                    doc_words.mark(doc_start, length)
                    tiles.append((item_start, doc_start, length))
        max_length = length - 1
    return tiles


class SeedIndexedText:
    """A document's word hashes and sorted seed index, reused for tiling against many items."""

    def __init__(self, words: np.ndarray, min_match: int) -> None:
        self._words = words
        self._min_match = min_match
        self._runs = RollingHash(words)
        seeds = self._runs.at(np.arange(len(words) - min_match + 1), min_match)
        self._places = np.argsort(seeds, kind="stable")
        self._seeds = seeds[self._places]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Compute ``greedy_tiles`` for the full text using only the words that can match."""
        starts = self._shared_seeds(item)
        covered = np.unique(np.add.outer(starts, np.arange(self._min_match)))
        positions = np.union1d(covered, covered + 1)
        excerpt = np.full(len(positions), ELLIPSIS, np.uint64)
        excerpt[np.searchsorted(positions, covered)] = self._words[covered]
        excerpt_tiles = greedy_tiles(item, excerpt, self._min_match)
        return [
            (start, int(positions[offset]), length)
            for start, offset, length in excerpt_tiles
        ]

    def _shared_seeds(self, item: np.ndarray) -> np.ndarray:
        """Return the item's seed positions in this text, limited to its first exact copy if any."""
        hasher = RollingHash(item)
        offsets = np.arange(len(item) - self._min_match + 1)
        if not len(offsets):
            return offsets
        seeds = hasher.at(offsets, self._min_match)
        starts, stops = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        rarest = np.argmin(stops - starts)
        origins = self._places[starts[rarest] : stops[rarest]] - rarest
        origins = origins[(origins >= 0) & (origins + len(item) <= len(self._words))]
        matches = origins[
            self._runs.at(origins, len(item)) == hasher.at(offsets[:1], len(item))
        ]
        if len(matches):
            return matches[0] + offsets
        _, unique_idx = np.unique(seeds, return_index=True)
        return self._places[
            concat_ranges(starts[unique_idx], (stops - starts)[unique_idx])
        ]


class _UnmarkedWords:
    """Tracks which words of a text are not yet covered by a tile."""

    def __init__(self, words: np.ndarray) -> None:
        self._hashes = RollingHash(words)
        self._marked = np.zeros(len(words), bool)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.concatenate([[0], np.cumsum(self._marked)])
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return starts, self._hashes.at(starts, length)

    def shares_run(self, other: _UnmarkedWords, length: int) -> bool:
        return not set(self.runs(length)[1].tolist()).isdisjoint(
            other.runs(length)[1].tolist()
        )

    def is_free(self, start: int, length: int) -> bool:
        return not self._marked[start : start + length].any()

    def mark(self, start: int, length: int) -> None:
        self._marked[start : start + length] = True


def _tokenize_normalized(texts: pa.Array) -> WordBatch:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), WIDE_PUNCTUATION, " ")
    return WordBatch(normalized, DROP_PUNCTUATION)


class _SeedIndex:
    """Sorted index of all item seeds, with a hash prefilter that rejects most other n-grams."""

    def __init__(self, items: pa.Table, config: TilingConfig) -> None:
        words = _tokenize_normalized(items["text"].combine_chunks())
        seeds = words.grams(config.min_match)
        order = np.argsort(seeds.hashes)
        self._tiling = config
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._offsets = words.offsets
        self._seeds = seeds.hashes[order]
        self._owners = seeds.rows[order]
        self._filter = np.zeros(1 << FILTER_BITS, bool)
        self._filter[self._seeds >> 64 - FILTER_BITS] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_normalized(texts)
        ngrams = words.grams(self._tiling.min_match)
        hits = np.flatnonzero(
            self._filter[(ngrams.hashes >> 64 - FILTER_BITS).view(np.int64)]
        )
        seed_starts = np.searchsorted(self._seeds, ngrams.hashes[hits])
        is_seed = self._seeds.take(seed_starts, mode="clip") == ngrams.hashes[hits]
        rows = ngrams.rows[hits[is_seed]]
        seed_starts = seed_starts[is_seed]
        row_starts = np.flatnonzero(run_start_mask(rows))
        leaks_by_row: list[list[Leak]] = [[] for _ in range(len(texts))]
        for row, seeds in zip(rows[row_starts], np.split(seed_starts, row_starts[1:])):
            if len(items := self._candidates(np.unique(seeds))):
                leaks_by_row[row] = self._tiling.leaks(
                    map(self._item, items), words.of(row)
                )
        return pa.array(leaks_by_row, pa.list_(LEAK))

    def _item(self, index: int) -> tuple[int | None, np.ndarray]:
        return (
            self._item_ids[index],
            self._words[self._offsets[index] : self._offsets[index + 1]],
        )

    def _candidates(self, starts: np.ndarray) -> np.ndarray:
        """Return the indices of items with enough matching seeds to be possible leaks."""
        counts = np.searchsorted(self._seeds, self._seeds[starts], "right") - starts
        items, hits = np.unique(
            self._owners[concat_ranges(starts, counts)], return_counts=True
        )
        sizes = self._offsets[items + 1] - self._offsets[items]
        return items[self._tiling.could_leak(sizes, hits)]


def _join_on_seeds(
    docs: DataFrame,
    items: DataFrame,
    n_bundles: int,
    config: TilingConfig,
    output_col: str,
) -> DataFrame:
    # Materialized surrogate keys identify rows even when ids are null or duplicated.
    row_id = F.monotonically_increasing_id()
    rows = cut_lineage(docs.select(F.struct("*").alias("row"), row_id.alias("doc")))
    texts = rows.select("doc", F.make_valid_utf8("row.text").alias("text"))
    items = cut_lineage(items.withColumn("item", row_id))
    candidates = cut_lineage(_candidate_pairs(texts, items, config))
    bundles = (
        skew_join(candidates, items, ["item"])
        .groupBy("doc", F.pmod(F.xxhash64("item"), F.lit(n_bundles)).alias("bundle"))
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )
    schema = pa.schema({"doc": pa.int64(), "leaks": pa.list_(LEAK)})

    def detect_leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _tokenize_normalized(chunk["text"])
            matches = []
            for row, bundle in enumerate(chunk["items"]):
                ids, item_texts = bundle.values.flatten()
                item_words = map(_tokenize_normalized(item_texts).of, range(len(ids)))
                matches.append(
                    config.leaks(zip(ids.to_pylist(), item_words), words.of(row))
                )
            yield pa.record_batch(
                [chunk["doc"], pa.array(matches, pa.list_(LEAK))], schema=schema
            )

    bundle_leaks = bundles.join(texts, "doc").mapInArrow(
        detect_leaks, to_spark_schema(schema)
    )
    merged = F.sort_array(F.flatten(F.collect_list("leaks")))
    doc_leaks = bundle_leaks.groupBy("doc").agg(merged.alias("leaks"))
    output_row = F.col("row").withField(output_col, F.coalesce("leaks", F.array()))
    return (
        rows.join(doc_leaks, "doc", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _candidate_pairs(
    texts: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs that share enough seeds to be possible leaks.

    Joining on a frequent seed would produce the cross product of its items and documents. Unless
    frequent seeds alone could flag an item as leaked, they are excluded from the join, and the
    words they cover are assumed to match in every pair.
    """

    def extract_seeds(df: DataFrame, owner: str, once: bool) -> DataFrame:
        emit_seeds = partial(_seeds, owner=owner, min_match=config.min_match, once=once)
        return df.mapInArrow(
            emit_seeds, f"{owner} long, seed long, place long, size long"
        )

    item_seeds = cut_lineage(extract_seeds(items, "item", once=False))
    is_frequent = (F.count_distinct("item") > STOCK_PHRASE_ITEMS).alias("stock")
    frequent_seeds = cut_lineage(
        item_seeds.groupBy("seed").agg(is_frequent).filter("stock")
    )
    flagged_seeds = skew_join(item_seeds, frequent_seeds, ["seed"], "left")
    word_pos = F.explode(
        F.sequence("place", F.col("place") + config.min_match - 1)
    ).alias("word")
    assumed_coverage = (
        flagged_seeds.filter("stock")
        .select("item", "size", word_pos)
        .groupBy("item", "size")
        .agg(F.count_distinct("word").alias("granted"))
        .filter(~config.could_leak(F.col("size"), 0, F.col("granted")))
    )
    join_seeds = flagged_seeds.join(assumed_coverage, ["item", "size"], "left").filter(
        "stock IS NULL OR granted IS NULL"
    )

    doc_seeds = cut_lineage(
        extract_seeds(texts, "doc", once=True).select("doc", "seed")
    )
    return (
        skew_join(doc_seeds, cut_lineage(join_seeds), ["seed"])
        .groupBy("doc", "item", "size", "granted")
        .count()
        .filter(
            config.could_leak(F.col("size"), F.col("count"), F.zeroifnull("granted"))
        )
        .select("doc", "item")
    )


def _seeds(
    batches: Iterator[pa.RecordBatch], owner: str, min_match: int, once: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds and word count, deduplicating seeds per text if ``once`` is set."""
    for chunk in chunk_batches(batches):
        words = _tokenize_normalized(chunk["text"])
        ngrams = words.grams(min_match)
        order = np.lexsort([ngrams.hashes, ngrams.rows])
        if once:
            order = order[run_start_mask(ngrams.rows, ngrams.hashes[order])]
        yield pa.record_batch(
            {
                owner: chunk[owner].take(ngrams.rows[order]),
                "seed": ngrams.hashes[order].view(np.int64),
                "place": ngrams.positions[order],
                "size": words.counts[ngrams.rows[order]],
            }
        )

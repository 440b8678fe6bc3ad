"""Pack tokenized documents into as few fixed-size training sequences as possible.

Only documents longer than a sequence are split. Spark counts the pieces of each length,
``bin_completion`` builds a plan for the whole corpus from that histogram (at most ``capacity``
rows), and Spark assigns the pieces to their planned positions. Packing is therefore global, and
the number of sequences does not depend on how the corpus is partitioned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    select_id_and_text,
    lengths_to_offsets,
    pack_binary_column,
    chunk_batches,
    concat_ranges,
)
from sluiceway.llm.bin_completion import MAX_SEARCH_STEPS, PackingPlan, plan_bins
from sluiceway.llm.cluster import get_shuffle_partitions
from sluiceway.llm.tokens import TOKENIZING_BYTES, broadcast_encoder
from sluiceway.session import cut_lineage

SEQUENCE_TOKENS = 1024

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "from_rank", "to_rank", "copies", "sequence", "offset"], pa.int64()
    )
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, ``length``
    and ``ids``. Only a document's first piece may be shorter. A null or empty text yields one piece
    containing the end id. Every row is processed, even if its id is null or duplicated.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, TOKENIZING_BYTES):
            token_ids, doc_offsets = encoder.value.encode(chunk["text"])
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.where(
                piece_indices == 0,
                (doc_lengths[row_indices] - 1) % capacity + 1,
                capacity,
            )
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[row_indices],
                    "length": piece_lengths,
                    "ids": pack_binary_column(token_ids, piece_offsets),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` in that sequence to rows that have a ``length``.

    Pieces in a sequence are contiguous from offset 0. Duplicate rows each get their own position.
    A row whose length is null or not between 1 and ``capacity`` gets nulls. Full-length pieces
    form their own sequences and are not shuffled.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    checkpointed = cut_lineage(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            length.cast("long"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # Salt the ranking window so that pieces of the same length need not fit in a single task.
    is_short = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    salt = F.pmod(F.xxhash64("row"), F.lit(get_shuffle_partitions(spark)))
    short_pieces = checkpointed.filter(is_short).withColumn("lane", salt)
    salt_counts = short_pieces.groupBy("length", "lane").count()
    plan = plan_bins(
        dict(short_pieces.groupBy("length").count().collect()), capacity, search_steps
    )

    salt_window = Window.partitionBy("length").orderBy("lane")
    preceding_salts = salt_window.rowsBetween(Window.unboundedPreceding, -1)
    rank_offset = F.zeroifnull(F.sum("count").over(preceding_salts)).alias("before")
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row")
    )
    ranked = short_pieces.join(
        salt_counts.select("length", "lane", rank_offset), ["length", "lane"]
    ).withColumn("rank", F.col("before") + local_rank - 1)
    # Safe to broadcast: a plan has a few rows per length and per search step at any corpus size.
    placements = F.broadcast(spark.createDataFrame(_places(plan)))
    relative_rank = F.col("rank") - F.col("from_rank")
    sequences_filled = F.call_function("div", relative_rank, F.col("copies"))
    packed_short_pieces = (
        ranked.join(placements, "length")
        .filter(F.col("rank").between(F.col("from_rank"), F.col("to_rank")))
        .select(
            "piece.*",
            (F.col("sequence") + sequences_filled).alias("sequence_id"),
            (F.col("offset") + relative_rank % F.col("copies") * length).alias(
                "offset"
            ),
        )
    )
    full_or_invalid_pieces = checkpointed.filter(~is_short).select(
        "piece.*",
        F.when(length == capacity, F.col("row") + plan.total()).alias("sequence_id"),
        F.when(length == capacity, F.lit(0).cast("long")).alias("offset"),
    )
    return packed_short_pieces.union(full_or_invalid_pieces)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _places(plan: PackingPlan) -> pa.Table:
    """Map rank ranges for each piece length to runs of sequences with the same packing pattern."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in sorted(plan.items()):
        offset = 0
        for length, copies in pattern:
            from_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + copies * num_bins,
            )
            placement = (
                length,
                from_rank,
                next_rank[length] - 1,
                copies,
                sequence_id,
                offset,
            )
            rows.append(dict(zip(PLACEMENTS_SCHEMA.names, placement)))
            offset += copies * length
        sequence_id += num_bins
    return pa.Table.from_pylist(rows, PLACEMENTS_SCHEMA)

"""Store a corpus as a single sharded stream of token ids, with random access to any token.

See ``direct_codes`` for the shard format. A store is a directory of shards plus a Parquet
``manifest`` that records the stream position of each shard's first token. Each task attempt writes
to unique file names, and a shard is committed only through the manifest, so a failed or retried
task at worst leaves orphaned files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    select_id_and_text,
    lengths_to_offsets,
    pack_binary_column,
    chunk_batches,
)
from sluiceway.llm.cluster import get_shuffle_partitions
from sluiceway.llm.direct_codes import Shard, write_shard
from sluiceway.llm.tokens import TOKENIZING_BYTES, broadcast_encoder
from sluiceway.operators.joins import skew_join
from sluiceway.session import cut_lineage
from sluiceway.sources.paths import SharedPath, resolve_executor_filesystem

# Flush a shard once it reaches this many tokens, to bound task memory.
SHARD_TOKENS = 4 << 20

# Lookup positions are matched to shards with an equi-join on buckets of 2^22 tokens.
STRETCH_BITS = 22

MANIFEST_SCHEMA = "shard string, start long, n_tokens long"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_path`` points to a vocabulary file, and ``store_dir`` must not already exist. A null
    or empty text produces only ``end_id``. Every row is stored: null ids sort first, and rows with
    the same id are ordered by text. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    root = SharedPath(spark, store_dir)
    if root.exists():
        raise FileExistsError(store_dir)
    root.make_folder()
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(
        _write_shards, root=root.uri(), encoder=encoder, shard_tokens=shard_tokens
    )
    shards = cut_lineage(
        sorted_docs.mapInArrow(write_partition, f"part long, {MANIFEST_SCHEMA}")
    )
    # This unpartitioned window only processes one row per write task.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offsets = partition_totals.select(
        "part", F.zeroifnull(F.sum("total").over(preceding_window)).alias("before")
    )
    start = (F.col("before") + F.col("start")).alias("start")
    shards.join(partition_offsets, "part").select(
        "shard", start, "n_tokens"
    ).write.parquet(f"{root}/manifest")


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (stream position), ``n_tokens`` and ``ids``."""
    root = SharedPath(spark, store_dir).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with _open_shard(root, entry["shard"]) as shard:
                (doc_ids, offsets), token_ids = shard.documents(), shard.all_ids()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_binary_column(token_ids, offsets),
                }
            )

    shards = _read_manifest(spark, store_dir).repartition(get_shuffle_partitions(spark))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions_df: DataFrame, store_dir: str) -> DataFrame:
    """Return each stream ``position`` with its ``token_id``, which is null if no token is there.

    Only the bytes that encode each requested token are read.
    """
    spark = positions_df.sparkSession
    root = SharedPath(spark, store_dir).uri()

    def to_bucket(position: Column) -> Column:
        return F.shiftright(position, STRETCH_BITS)

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = (
                np.full(len(batch), -1),
                batch["place"].fill_null(0).to_numpy(),
            )
            for name in batch["shard"].drop_null().unique().to_pylist():
                rows = pc.indices_nonzero(pc.equal(batch["shard"], name)).to_numpy()
                with _open_shard(root, name) as shard:
                    token_ids[rows] = [
                        shard[offset] for offset in offsets[rows].tolist()
                    ]
            nullable_ids = pa.array(token_ids, mask=token_ids < 0)
            yield pa.record_batch(
                {"position": batch["position"], "token_id": nullable_ids}
            )

    position = F.col("position")
    start = F.col("start")
    shard_buckets = F.sequence(
        to_bucket(start), to_bucket(start + F.col("n_tokens") - 1)
    )
    shards_by_bucket = (
        _read_manifest(spark, store_dir)
        .select(F.explode(shard_buckets).alias("stretch"), F.struct("*").alias("entry"))
        .groupBy("stretch")
        .agg(F.collect_list("entry").alias("entries"))
    )
    bucketed_df = positions_df.select(position.cast("long")).withColumn(
        "stretch", to_bucket(position)
    )
    entry = F.get(
        F.filter("entries", lambda e: (position - e.start).between(0, e.n_tokens - 1)),
        0,
    )
    locations_df = skew_join(bucketed_df, shards_by_bucket, ["stretch"], "left").select(
        position, entry.shard.alias("shard"), (position - entry.start).alias("place")
    )
    return locations_df.sortWithinPartitions("position").mapInArrow(
        read_tokens, "position long, token_id long"
    )


def _read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store_dir}/manifest")


@contextmanager
def _open_shard(root: str, name: str) -> Iterator[Shard]:
    filesystem, path = resolve_executor_filesystem(f"{root}/{name}")
    with filesystem.open_input_file(path) as source:
        yield Shard(source)


def _write_shards(
    batches: Iterator[pa.RecordBatch], root: str, encoder: Broadcast, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    start = 0
    for shard_index, chunks in enumerate(
        _encode_into_shards(batches, encoder, shard_tokens)
    ):
        doc_ids, lengths, token_ids = zip(*chunks)
        name = f"{partition_id:07d}-{shard_index:05d}-{attempt_id}.dac"
        offsets = lengths_to_offsets(np.concatenate(lengths))
        filesystem, path = resolve_executor_filesystem(f"{root}/{name}")
        with filesystem.open_output_stream(path) as sink:
            write_shard(
                sink, pa.concat_arrays(doc_ids), offsets, np.concatenate(token_ids)
            )
        n_tokens = int(offsets[-1])
        entry = {
            "part": partition_id,
            "shard": name,
            "start": start,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])
        start += n_tokens


def _encode_into_shards(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, shard_tokens: int
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield one list of (document ids, token counts, token ids) chunks per shard."""
    buffer, n_tokens = [], 0
    for chunk in chunk_batches(batches, min(TOKENIZING_BYTES, shard_tokens)):
        token_ids, offsets = encoder.value.encode(chunk["text"])
        buffer.append((chunk["doc_id"], np.diff(offsets), token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer

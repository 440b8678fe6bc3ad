"""Publish rows to a key-value store as ``(key, field, value)`` entries, like Redis hashes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import batched, chain
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.sources.paths import SharedPath, resolve_executor_filesystem
from sluiceway.sources.tasks import for_each_partition

Entry = tuple[str, str, str]
ENTRY_COLUMNS = ("store_key", "field_name", "field_value")
MAX_BATCH_ENTRIES = 500


class EntryWriter(Protocol):
    """A connection to the store. Writes must be idempotent upserts."""

    def write(self, entries: Sequence[Entry]) -> None: ...

    def close(self) -> None: ...


def to_entries(df: DataFrame, key: Column, fields: Sequence[str]) -> DataFrame:
    """Unpivot each row into one entry per non-null field, casting values to strings."""
    key_col, name_col, value_col = ENTRY_COLUMNS
    string_df = df.select(
        key.alias(key_col), *[F.col(field).cast("string") for field in fields]
    )
    return string_df.unpivot(key_col, list(fields), name_col, value_col).filter(
        F.col(value_col).isNotNull()
    )


def publish(
    entries_df: DataFrame,
    writer_factory: Callable[[], EntryWriter],
    batch_size: int = MAX_BATCH_ENTRIES,
) -> None:
    """Write entries from the executors in batches of at most ``batch_size``.

    Each non-empty partition opens one writer and closes it even if a write fails.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        entry_batches = batched(rows, batch_size)
        if first_batch := next(entry_batches, None):
            with closing(writer_factory()) as writer:
                for entry_batch in chain([first_batch], entry_batches):
                    writer.write(entry_batch)

    for_each_partition(entries_df.select(*ENTRY_COLUMNS), write_partition)


class FileWriter:
    """Writes entries to a single JSON Lines file, which becomes visible on close."""

    def __init__(self, directory_uri: str) -> None:
        self._files, self._folder = resolve_executor_filesystem(directory_uri)
        self._name = f"{uuid.uuid4().hex}.json"
        self._stream = self._files.open_output_stream(f"{self._folder}/_{self._name}")

    def write(self, entries: Sequence[Entry]) -> None:
        lines = (
            json.dumps(dict(zip(ENTRY_COLUMNS, entry))) + "\n" for entry in entries
        )
        self._stream.write("".join(lines).encode())

    def close(self) -> None:
        self._stream.close()
        self._files.move(
            f"{self._folder}/_{self._name}", f"{self._folder}/{self._name}"
        )


def make_file_writer_factory(
    spark: SparkSession, path: str
) -> Callable[[], EntryWriter]:
    """Create the directory ``path`` and return a factory for writers that write to it."""
    output_dir = SharedPath(spark, path)
    output_dir.make_folder()
    uri = output_dir.uri()
    return lambda: FileWriter(uri)


def read_published_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read entries written via ``make_file_writer_factory``, deduplicated across task retries."""
    schema = ", ".join(f"{name} string" for name in ENTRY_COLUMNS)
    return spark.read.schema(schema).json(path, mode="FAILFAST").distinct()

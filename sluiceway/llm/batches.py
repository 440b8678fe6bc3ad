"""Helpers for passing text to vectorised kernels in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type

# Kernels need tens of bytes of scratch memory per byte of input text.
CHUNK_BYTES = 1 << 20


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``chunk_bytes`` of ``text`` plus one extra row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        )
        for start, stop in pairwise([*chunk_starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Wrap ``kernel`` in an Arrow UDF that processes text in chunks and treats null as empty."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})])
        results = [kernel(chunk["text"].fill_null("")) for chunk in chunks]
        return pa.chunked_array(results, return_type).combine_chunks()

    return lambda text: apply_kernel(F.make_valid_utf8(text))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as valid UTF-8."""
    # A redundant cast would prevent Spark from recognising and reusing identical shuffles.
    doc_id = F.col("doc_id")
    is_long = docs.select("doc_id").dtypes[0][1] == "bigint"
    text = F.make_valid_utf8("text").alias("text")
    return docs.select(doc_id if is_long else doc_id.cast("long"), text)


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_type(pa.struct(list(schema)))


def unpack_binary_column(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat values and row offsets, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start

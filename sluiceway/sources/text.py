"""Read and write text files as plain lines, ``(key,count)`` lines, or one file per row."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import substring_before_last
from sluiceway.sources.paths import SharedPath, resolve_executor_filesystem
from sluiceway.sources.tasks import for_each_partition

BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_IDS_PER_TASK = 1 << 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``value`` per line, splitting on LF, CR or CRLF and dropping a leading BOM."""
    return spark.read.text(path)


def write_lines(lines_df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write a single-column DataFrame as lines, repartitioning first if ``num_files`` is given.

    Fails if ``path`` exists.
    """
    (lines_df.repartition(num_files) if num_files else lines_df).write.text(path)


def write_concatenated(df: DataFrame, text_col: str, path: str) -> None:
    """Concatenate many texts into a few files, yielding the same lines as one file per text.

    This avoids the small-file overhead of listing and opening a file per text on read.
    """
    body = F.regexp_replace(text_col, rf"\A{BYTE_ORDER_MARK}", "").alias("body")
    bodies_df = df.filter(~F.col(text_col).isin("", BYTE_ORDER_MARK)).select(body)
    # Readers strip a file's leading BOM, so prepend one to protect any BOM that is part of the data.
    is_first_row = F.monotonically_increasing_id() % ROW_IDS_PER_TASK == 0
    bom_prefix = F.when(is_first_row, BYTE_ORDER_MARK).otherwise("")
    # The writer restores the trailing LF. After a trailing CR, it forms a single CRLF line ending.
    content = F.concat(bom_prefix, F.regexp_replace("body", r"\n\z", ""))
    bodies_df.select(content).write.option("maxRecordsPerFile", 0).text(path)


def write_counts(counts_df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write a DataFrame of keys and counts as unescaped ``(key,count)`` lines."""
    key_col, count_col = counts_df.columns
    write_lines(
        counts_df.select(F.format_string("(%s,%s)", key_col, count_col)),
        path,
        num_files,
    )


def read_counts(
    spark: SparkSession, path: str, key_col: str, count_col: str
) -> DataFrame:
    """Read ``(key,count)`` lines. Keys may contain commas and parentheses."""
    pair_text = F.substr("value", F.lit(2), F.length("value") - 2)
    return read_lines(spark, path).select(
        substring_before_last(pair_text, ",").alias(key_col),
        F.substring_index(pair_text, ",", -1).cast("bigint").alias(count_col),
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and raw binary ``content`` of each non-empty file."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.filter(F.col("length") > 0).select("path", "content")


def write_whole_files(df: DataFrame, name: Column, text: Column, path: str) -> None:
    """Write each row's ``text`` to its own UTF-8 file in a new directory.

    Each file is written to a temporary path and then renamed, so task retries never expose
    partial files.
    """
    target = SharedPath(df.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    target.make_folder()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        fs, output_dir = resolve_executor_filesystem(uri)
        temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for file_name, content in zip(*batch.to_pydict().values()):
                if not file_name or "/" in file_name:
                    raise ValueError(f"not a plain file name: {file_name!r}")
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content or b"")
                fs.move(temp_path, f"{output_dir}/{file_name}")

    for_each_partition(
        df.select(name.alias("name"), text.cast("binary").alias("text")),
        write_partition,
    )

"""Idempotent streaming sinks: replaying a micro-batch leaves the output unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from sluiceway.operators.user_code import Columns, State, resume_groups
from sluiceway.session import make_unique_name
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.upserts import KeyedTable

BATCH_COLUMN = "batch_no"


class Sink(Protocol):
    """Interface for writing a stream to a directory and reading the output back."""

    def writer(self, path: str) -> DataStreamWriter: ...

    def read(self, spark: SparkSession, path: str) -> DataFrame: ...


@dataclass(frozen=True)
class AppendSink:
    """Appends rows with Spark's file sink, whose metadata log provides exactly-once output."""

    rows: DataFrame

    def writer(self, path: str) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.rows.schema).parquet(path)


@dataclass(frozen=True)
class UpsertSink:
    """Upserts by key, keeping the row with the highest ``order`` values across all micro-batches."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def writer(self, path: str) -> DataStreamWriter:
        table = self._table(path)
        return self.rows.writeStream.foreachBatch(
            lambda batch_df, _batch_id: table.merge(batch_df)
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self._table(path).read(spark)

    def _table(self, path: str) -> KeyedTable:
        return KeyedTable(path, self.rows.schema, self.keys, self.order)


@dataclass(frozen=True)
class SnapshotSink:
    """Materializes a streaming aggregation or keyed state as a table for downstream jobs.

    Each micro-batch upserts only the changed rows, whereas Spark's complete output mode would
    emit the full result every time.
    """

    updates: DataFrame
    keys: Sequence[str]

    def writer(self, path: str) -> DataStreamWriter:
        table = self._table(path)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge(batch_df.withColumn(BATCH_COLUMN, F.lit(batch_id)))

        return self.updates.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self._table(path).read(spark).drop(BATCH_COLUMN)

    def _table(self, path: str) -> KeyedTable:
        schema = StructType(
            [*self.updates.schema, StructField(BATCH_COLUMN, LongType())]
        )
        return KeyedTable(path, schema, self.keys, [BATCH_COLUMN])


@dataclass(frozen=True)
class StatefulAppendSink:
    """Runs a stateful function on each key's new rows, sorted by ``order``, and appends its output.

    ``decide(rows, state)`` returns columns matching ``output_schema`` and the key's next state, a
    mapping matching ``state_schema``; the initial state is None. Spark's built-in stateful operators
    pass a key's rows unsorted, so the function would have to buffer them all. Here Spark sorts them
    and passes them in bounded batches. Each key still runs in one task, as its rows are interdependent.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    decide: Callable[[pa.RecordBatch, State | None], tuple[Columns, State]]
    state_schema: str
    output_schema: str

    def writer(self, path: str) -> DataStreamWriter:
        state_col = F.lit(None).cast(DataType.fromDDL(self.state_schema)).alias("state")
        schema = self.rows.select(
            *self.keys, state_col, F.lit(0).cast("long").alias(BATCH_COLUMN)
        ).schema
        state_table = KeyedTable(f"{path}/states", schema, self.keys, [BATCH_COLUMN])

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Commit output and state together in a single rename; retries reuse the committed result.
            spark = batch_df.sparkSession
            committed_path = SharedPath(spark, f"{path}/batches/{batch_id}")
            result_df = resume_groups(
                batch_df,
                state_table.read(spark),
                self.keys,
                self.order,
                self.decide,
                self.output_schema,
            )
            if not committed_path.exists():
                staging_path = SharedPath(
                    spark, f"{path}/batches/{make_unique_name('_draft')}"
                )
                result_df.write.parquet(str(staging_path))
                staging_path.move_to(committed_path)
            committed_df = spark.read.schema(result_df.schema).parquet(
                str(committed_path)
            )
            state_updates_df = committed_df.filter(F.col("key").isNotNull())
            state_table.merge(
                state_updates_df.select(
                    "key.*", "state", F.lit(batch_id).alias(BATCH_COLUMN)
                )
            )

        return self.rows.writeStream.foreachBatch(process_batch)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        batches_dir = SharedPath(spark, f"{path}/batches")
        batches_dir.make_folder()
        schema = StructType().add("output", DataType.fromDDL(self.output_schema))
        committed_df = spark.read.schema(schema).parquet(
            str(batches_dir), recursiveFileLookup=True
        )
        return committed_df.filter(F.col("output").isNotNull()).select("output.*")

"""Run streaming jobs continuously, on available data, or by replaying batch inputs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluiceway.operators.skew import HotKeys
from sluiceway.session import (
    clone_session,
    is_local,
    make_scratch_path,
    make_unique_name,
)
from sluiceway.sources.paths import SharedPath
from sluiceway.streaming.sinks import Sink

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Store state on executor disk instead of the heap, checkpoint only each micro-batch's changes,
# and let stream-stream joins use one state store per task instead of four.
ROCKSDB_STATE = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session for one streaming job.

    Uses RocksDB unless the caller has configured a state store. AQE does not coalesce streaming
    partitions, so in local mode shuffle partitions are capped at the number of cores.
    """
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        "spark.sql.streaming.multipleWatermarkPolicy": "min",
    }
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        settings[SHUFFLE_PARTITIONS_CONF] = str(
            min(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), cores)
        )
    if spark.conf.get(STATE_STORE, None) is None:
        settings |= ROCKSDB_STATE
    return clone_session(spark, settings)


class StreamJob:
    """A named streaming job that stores its output, checkpoints and state under one directory.

    Build the stream from ``session``. Each run resumes from the last checkpoint in that
    directory, and the query is listed in ``session.streams`` while it is active.
    """

    def __init__(
        self, spark: SparkSession, name: str, base_dir: str | None = None
    ) -> None:
        self.name = name
        self.folder = base_dir or make_scratch_path(spark, "stream")
        self.session = create_stream_session(spark)
        self._caller = spark

    def hot_keys(self, history_df: DataFrame, key: str) -> HotKeys:
        """Return the hot values of ``key``, detected in ``history_df`` and saved on the first run.

        They determine how state is partitioned, so every later run must reuse the same values.
        """
        hot_keys_path = SharedPath(self.session, f"{self.folder}/hot/{key}.json")
        if not hot_keys_path.exists():
            hot_keys_path.write_text(
                json.dumps(list(HotKeys.find(history_df, [key]).pieces.items()))
            )
        return HotKeys([key], dict(json.loads(hot_keys_path.read_text())))

    def start(self, sink: Sink, every: str = "10 seconds") -> StreamingQuery:
        """Start a query with a processing-time trigger that runs until it is stopped."""
        return self._writer(sink).trigger(processingTime=every).start()

    def drain(self, sink: Sink) -> StreamingQuery:
        """Process all available input, then stop."""
        query = self._writer(sink).trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def read(self, sink: Sink) -> DataFrame:
        """Return the sink's current contents."""
        return sink.read(self._caller, f"{self.folder}/rows")

    def run(self, sink: Sink) -> DataFrame:
        """Process all available input and return the sink's contents."""
        self.drain(sink)
        return self.read(sink)

    def _writer(self, sink: Sink) -> DataStreamWriter:
        writer = sink.writer(f"{self.folder}/rows").queryName(self.name)
        return writer.option("checkpointLocation", f"{self.folder}/progress")


class ReplayJob(StreamJob):
    """A streaming job that replays static DataFrames one batch at a time, as in a backfill.

    The query stops after each input batch and resumes for the next. Each batch is written only
    once per job directory, so an interrupted replay is safe to rerun.
    """

    def __init__(
        self, spark: SparkSession, name: str, base_dir: str | None = None
    ) -> None:
        super().__init__(spark, name, base_dir)
        self._inputs: list[list[DataFrame]] = []

    def stream(
        self,
        batches: Sequence[DataFrame],
        columns: Sequence[str],
        max_bytes_per_trigger: int | None = None,
    ) -> DataFrame:
        """Register an input and return a stream that replays ``columns`` of its batches.

        Each input batch is one micro-batch. Set ``max_bytes_per_trigger`` to split it, but only if
        row order does not matter, i.e. there are no watermarks or order-dependent rules.
        """
        input_dir = self._inbox(len(self._inputs))
        input_dir.make_folder()
        self._inputs.append([batch_df.select(*columns) for batch_df in batches])
        reader = self.session.readStream.schema(self._inputs[-1][0].schema)
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        return reader.parquet(str(input_dir), recursiveFileLookup=True)

    def run(self, sink: Sink) -> DataFrame:
        for batch_index, batches in enumerate(zip(*self._inputs, strict=True)):
            for input_index, batch_df in enumerate(batches):
                target_path = self._inbox(input_index) / str(batch_index)
                if not target_path.exists():
                    staging_path = self._inbox(input_index) / make_unique_name("_draft")
                    batch_df.write.parquet(str(staging_path))
                    staging_path.move_to(target_path)
            self.drain(sink)
        return self.read(sink)

    def _inbox(self, input_index: int) -> SharedPath:
        return SharedPath(self.session, f"{self.folder}/inbox/{input_index}")

"""Run side effects on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def for_each_partition(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Apply ``func`` to each partition like ``foreachPartition``, but with Arrow batches as input.

    Spark may rerun a task, so ``func`` must be idempotent.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        yield from ()

    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()

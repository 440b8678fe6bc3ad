"""Write valid rows and quarantine invalid ones in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sluiceway.sources.catalog import declare_table
from sluiceway.sources.paths import SharedPath

ROUTE = "route"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class RowRouter:
    """Accepts the ``rows`` that match the ``good`` predicate and quarantines the rest.

    ``accepted`` and ``quarantined`` list the columns to keep for each route. The routes are
    partitions of one directory, ``route=accepted`` and ``route=quarantine``, so the input is
    parsed once, no shuffle is needed, and both are committed together.
    """

    rows: DataFrame
    good: Column
    accepted: Sequence[str]
    quarantined: Sequence[str]

    def store(self, path: str, table: str | None = None) -> DataFrame:
        """Write the rows to a new directory and ``read`` them back.

        If ``table`` is given, the accepted partition is registered in the catalog under that name.
        """
        spark = self.rows.sparkSession
        self._routed.write.partitionBy(ROUTE).parquet(path)
        if table:
            location = SharedPath(spark, path) / f"{ROUTE}={ACCEPTED}"
            location.make_folder()
            schema = self.rows.select(*self.accepted).schema
            declare_table(spark, table, schema, location=str(location))
        return self.read(spark, path)

    def writer(self, path: str) -> DataStreamWriter:
        """Return a writer for streaming input that appends both routes to ``path`` exactly once."""
        return (
            self._routed.writeStream.format("parquet")
            .partitionBy(ROUTE)
            .option("path", path)
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all stored rows with their ``route``. Columns not kept for that route are null."""
        return spark.read.schema(self._routed.schema).parquet(path)

    @cached_property
    def _routed(self) -> DataFrame:
        def mask_by_route(name: str) -> Column:
            if name in self.accepted and name in self.quarantined:
                return F.col(name)
            route = ACCEPTED if name in self.accepted else QUARANTINE
            return F.when(F.col(ROUTE) == route, F.col(name)).alias(name)

        routed_df = self.rows.withColumn(
            ROUTE, F.when(self.good, ACCEPTED).otherwise(QUARANTINE)
        )
        return routed_df.select(
            *map(mask_by_route, dict.fromkeys([*self.accepted, *self.quarantined])),
            ROUTE,
        )

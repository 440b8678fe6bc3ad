"""Access message brokers, document stores and search indexes through their Spark connectors.

The connector's package must be on the classpath, for example via ``--packages``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.session import cut_and_measure, cut_lineage
from sluiceway.sources.catalog import insert


class SyncResult(NamedTuple):
    rows_sent: int
    rows_received: int


@dataclass(frozen=True)
class ExternalStore:
    """A topic, collection or index, defined by a Spark data source and its options.

    Writes to a ``keyed`` store are upserts.
    """

    source: str
    options: Mapping[str, str] = field(repr=False)
    takes_schema: bool = True
    keyed: bool = False

    def pull(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the store's contents and conform them to ``schema``."""
        reader = spark.read.format(self.source).options(**self.options)
        nullable_schema = schema.toNullable()
        return (
            (reader.schema(nullable_schema) if self.takes_schema else reader)
            .load()
            .to(nullable_schema)
        )

    def push(self, df: DataFrame) -> None:
        df.write.format(self.source).options(**self.options).mode("append").save()

    def sync(self, spark: SparkSession, table: str) -> SyncResult:
        """Sync the store with a catalog table by copying missing rows in both directions.

        The store is read once. Reruns are idempotent, even after an interruption. Rows are
        compared on all columns and never deleted, so this is for append-only data. Keyed stores
        are rejected because there is no way to tell which of two rows with the same key is newer.
        """
        if self.keyed:
            raise ValueError(
                f"rows of a {self.source} store can change; push or pull them instead"
            )
        table_df = spark.table(table).distinct()
        store_df = cut_lineage(self.pull(spark, table_df.schema).distinct())
        # Materialize both diffs first, since they would otherwise shrink while being written.
        outgoing_df, outgoing_metrics = cut_and_measure(
            table_df.subtract(store_df), rows=F.count("*")
        )
        incoming_df, incoming_metrics = cut_and_measure(
            store_df.subtract(table_df), rows=F.count("*")
        )
        if outgoing_metrics["rows"]:
            self.push(outgoing_df)
        if incoming_metrics["rows"]:
            insert(incoming_df, table)
        return SyncResult(outgoing_metrics["rows"], incoming_metrics["rows"])


def kafka_topic(servers: Sequence[str], topic: str) -> ExternalStore:
    """Return a Kafka store for messages in the format produced by ``topics.encode``."""
    options = {
        "kafka.bootstrap.servers": ",".join(servers),
        "subscribe": topic,
        "topic": topic,
    }
    return ExternalStore("kafka", options, takes_schema=False)


def mongodb_collection(uri: str, database: str, collection: str) -> ExternalStore:
    """Return a MongoDB store that upserts documents by ``_id``."""
    options = {"connection.uri": uri, "database": database, "collection": collection}
    return ExternalStore("mongodb", options, keyed=True)


def elasticsearch_index(nodes: Sequence[str], index: str, id_col: str) -> ExternalStore:
    """Return an Elasticsearch store that upserts documents, using ``id_col`` as the document ID."""
    options = {
        "es.nodes": ",".join(nodes),
        "es.resource": index,
        "es.mapping.id": id_col,
    }
    return ExternalStore("org.elasticsearch.spark.sql", options, keyed=True)

"""Build and read bulk load files for document stores and search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.times import TIMESTAMP_FORMAT_OPTIONS
from sluiceway.operators.joins import skew_join
from sluiceway.sources.text import write_lines

# Prefix of every action line in a bulk file.
BULK_ACTION_PREFIX = '{"index":{"_index":'


def nest_children(
    parent_df: DataFrame, child_df: DataFrame, join_key: str, into: str
) -> DataFrame:
    """Nest each parent's child rows as a sorted array of structs, empty if there are none.

    The array is stored in a single document, so it must fit within the target store's document
    size limit. Orphaned child rows are filtered out before aggregation.
    """
    child_struct = F.struct(*[name for name in child_df.columns if name != join_key])
    grouped_df = (
        skew_join(child_df, parent_df.select(join_key), [join_key], "left_semi")
        .groupBy(join_key)
        .agg(F.sort_array(F.collect_list(child_struct)).alias(into))
    )
    return parent_df.join(grouped_df, join_key, "left").withColumn(
        into, F.coalesce(into, F.array())
    )


def write_bulk(frame: DataFrame, path: str, index: str, id_column: str) -> None:
    """Write files for Elasticsearch's bulk API: an action line and a source line per row.

    Both lines are written as a single value, so file boundaries and retries cannot separate them.
    """
    metadata = F.struct(
        F.lit(index).alias("_index"), F.col(id_column).cast("string").alias("_id")
    )
    source = F.struct(*[name for name in frame.columns if name != id_column])
    lines = [
        F.to_json(F.struct(metadata.alias("index"))),
        F.to_json(source, {"ignoreNullFields": "false", **TIMESTAMP_FORMAT_OPTIONS}),
    ]
    write_lines(frame.select(F.concat_ws("\n", *lines)), path)


def read_bulk(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_bulk`` output as rows of ``doc_id``, ``index_name`` and the source fields.

    Records are delimited by the action line prefix, so large files are read in parallel splits.
    """
    raw_record = F.col("value")
    record = F.when(raw_record.startswith(BULK_ACTION_PREFIX), raw_record).otherwise(
        F.concat(F.lit(BULK_ACTION_PREFIX), raw_record)
    )
    lines_df = spark.read.text(path, lineSep="\n" + BULK_ACTION_PREFIX).select(
        F.split(record, "\n").alias("lines")
    )
    action = F.from_json(
        F.col("lines")[0], "index struct<_index: string, _id: string>"
    )["index"]
    source = F.from_json(F.col("lines")[1], schema, TIMESTAMP_FORMAT_OPTIONS)
    return lines_df.select(action.alias("action"), source.alias("source")).select(
        F.col("action._id").alias("doc_id"),
        F.col("action._index").alias("index_name"),
        "source.*",
    )

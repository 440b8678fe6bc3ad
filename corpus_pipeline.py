"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the
other corpus tables. All stages except the last preserve their input columns, regardless of their
names. Empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
)
from sluiceway.llm.queries import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    get_high_quality_doc_ids,
    read_corpus_table,
)
from sluiceway.llm.tokens import get_tokenizer_path
from sluiceway.operators.sizing import repartition_if_small
from sluiceway.session import build_session, cut_lineage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus towards the documents marked as high quality in ``labels``.

    Null, empty and blank texts are dropped. Duplicate rows are kept or dropped together, and a null
    ID is weighted like any other. If no document is labelled as high quality, every document that
    contains words is kept.
    """
    docs = repartition_if_small(docs)
    log_ratios = quality.fit_log_ratios(docs, get_high_quality_doc_ids(spark, sf_dir))
    return quality.resample(docs, log_ratios).apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each cluster (nulls last).

    Identical rows count as duplicates, as do all texts without words.
    """
    return near_duplicates.drop_near_duplicates(repartition_if_small(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing half of a ``benchmark`` item in any order, or a word 13-gram of it.

    Each row is evaluated on its text alone. Null and empty texts are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(repartition_if_small(docs), benchmark)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by markers, and recount ``n_chars`` if it is there.

    Every row stays. A null text stays null, and so is its count.
    """
    masked = repartition_if_small(docs).withColumn(
        "text", personal_data.mask_pii(F.col("text"))
    )
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks, each with its ``ids`` and sequence position.

    A null or empty text produces a single chunk containing the end token ID.
    """
    chunks = packing.tokenize_into_pieces(
        repartition_if_small(docs),
        get_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    return packing.pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    arguments = parser.parse_args()
    packed = run(build_session("corpus_pipeline"), arguments.data_dir)
    packing.assemble_sequences(packed).write.parquet(arguments.output)


if __name__ == "__main__":
    main()

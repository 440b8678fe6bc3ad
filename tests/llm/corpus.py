"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import BIG_ID, random_text

Row = tuple[int | None, str | None]

# Names that the operators use for their own intermediate columns.
CLASHING_COLUMNS = (
    "key row piece lane rank node digest target place variant leaks doc path".split()
)


def documents(
    spark: SparkSession, rows: Iterable[Row], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus ``CLASHING_COLUMNS`` set to their own names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return spark.createDataFrame(table).repartition(n_partitions)


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfghß", k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for word in random_words(rng, n_edits):
        words[rng.randrange(len(words))] = word
    return words


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_words: int = 200_000) -> list[Row]:
    """Generate nulls, empty and blank texts, special characters, ties, duplicates and a multi-chunk text."""
    rng = random.Random(7)
    duplicate_text = " ".join(random_words(rng, 70))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t "),
        (None, duplicate_text),
        (None, None),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (-4, " ".join(random_words(rng, 60))),
        (-5, "x" * 5_000),
        (-6, "same " * 3_000),
        (BIG_ID, " ".join(random_words(rng, long_words))),
        *((-10 - n, random_text(rng, most=40)) for n in range(30)),
    ]

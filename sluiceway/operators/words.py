"""Tokenize text and count words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.text import split_lines, split_words


def tokenize(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with ``line_no``, ``token_no`` and ``word``, one row per token."""
    passthrough_cols = [name for name in df.columns if name != column]
    lines_df = df.select(
        *passthrough_cols,
        F.posexplode(split_lines(F.col(column))).alias("line_no", "line"),
    )
    words = F.posexplode(split_words(F.col("line"))).alias("token_no", "word")
    return lines_df.select(*passthrough_cols, "line_no", words).withColumns(
        {"line_no": F.col("line_no") + 1, "token_no": F.col("token_no") + 1}
    )


def count_words(lines_df: DataFrame, column: str = "value") -> DataFrame:
    """Count words in a batch or streaming DataFrame of lines, returning ``word`` and ``cnt``."""
    words_df = lines_df.select(F.explode(split_words(F.col(column))).alias("word"))
    return words_df.groupBy("word").agg(F.count("*").alias("cnt"))

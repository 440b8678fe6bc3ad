"""Jobs that process folders of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.sizing import repartition_if_small
from sluiceway.operators.sketches import estimate_frequent_items
from sluiceway.operators.words import count_words, tokenize
from sluiceway.session import make_scratch_path
from sluiceway.sources import text
from sluiceway.sources.tables import read_table


def count_words_in_folder(
    spark: SparkSession, input_path: str, output_path: str, files: int | None = 1
) -> DataFrame:
    """Count words in a folder of text files, write ``(word,cnt)`` lines and return the counts.

    Writes a single file by default. With ``files=None`` each task writes its own file, which suits
    a large vocabulary. Fails if ``output_path`` exists.
    """
    text.write_counts(
        count_words(text.read_lines(spark, input_path)), output_path, files
    )
    return text.read_counts(spark, output_path, "word", "cnt")


def _prepare_text_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the text of all ``text_files`` rows to a scratch folder and return its path."""
    folder = make_scratch_path(spark, "texts")
    texts = read_table(spark, data_dir, "text_files").select("file_text")
    text.write_concatenated(repartition_if_small(texts), "file_text", folder)
    return folder


LINES_SQL = r"""
SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT file_id,
             regexp_replace(file_text, '(\r\n|\r|\n)$', '').str_split_regex('\r\n|\r|\n') AS lines
      FROM text_files WHERE file_text <> '')
"""


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each file and return every word with its line number and position in the line."""
    files = read_table(spark, data_dir, "text_files").select("file_id", "file_text")
    return tokenize(repartition_if_small(files), "file_text")


TOKEN_POSITIONS_SQL = f"""
SELECT file_id, line_no, generate_subscripts(words, 1)::INT AS token_no, unnest(words) AS word
FROM (SELECT file_id, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS words
      FROM ({LINES_SQL}) WHERE NOT regexp_full_match(line, ' +'))
"""


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words across all text files and write the counts as text."""
    output = output or make_scratch_path(spark, "word_counts")
    return count_words_in_folder(
        spark, _prepare_text_folder(spark, data_dir), output, files=None
    )


WORD_COUNT_SQL = rf"""
WITH text_files AS (
    SELECT file_id, regexp_replace(file_text, '^\x{{FEFF}}', '') AS file_text FROM main.text_files)
SELECT word, count(*) AS cnt FROM ({TOKEN_POSITIONS_SQL}) GROUP BY word
"""


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of line lengths, in characters, across all text files."""
    lines = text.read_lines(spark, _prepare_text_folder(spark, data_dir))
    return lines.groupBy(F.length("value").alias("line_length")).agg(
        F.count("*").alias("lines")
    )


LINE_LENGTHS_SQL = rf"""
WITH text_files AS (
    SELECT file_id, regexp_replace(file_text, '^\x{{FEFF}}', '') AS file_text FROM main.text_files)
SELECT length(line)::INT AS line_length, count(*) AS lines FROM ({LINES_SQL}) GROUP BY 1
"""


def file_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each text as ``FILE_ID.txt``, then list the size and SHA-256 of each non-empty file."""
    output = output or make_scratch_path(spark, "text_files")
    files = read_table(spark, data_dir, "text_files").select("file_id", "file_text")
    file_name = F.concat(F.col("file_id").cast("string"), F.lit(".txt"))
    text.write_whole_files(
        repartition_if_small(files), file_name, F.col("file_text"), output
    )
    return text.read_whole_files(spark, output).select(
        F.regexp_extract("path", r"(-?[0-9]+)\.txt\z", 1)
        .cast("bigint")
        .alias("file_id"),
        F.length("content").cast("bigint").alias("n_bytes"),
        F.length(F.col("content").cast("string")).cast("bigint").alias("n_chars"),
        F.sha2("content", 256).alias("text_sha256"),
    )


FILE_DIGESTS_SQL = """
SELECT file_id, strlen(file_text) AS n_bytes, length(file_text) AS n_chars,
       sha256(file_text) AS text_sha256
FROM text_files WHERE file_text <> ''
"""


def frequent_words(
    spark: SparkSession, data_dir: str, support: float = 0.005
) -> DataFrame:
    """Find frequent words and estimate their counts.

    Returns every word with a relative frequency above ``support`` and none below ``support / 2``.
    The vocabulary is never shuffled: each task emits one fixed-size sketch.
    """
    files = repartition_if_small(
        read_table(spark, data_dir, "text_files").select("file_text")
    )
    words = files.select(F.explode(F.split("file_text", r"[ \n\r]+")).alias("word"))
    frequent_items = estimate_frequent_items(
        words.filter(F.col("word") != ""), "word", 0.75 * support
    )
    return frequent_items.toDF("word", "est_count", "total_words")

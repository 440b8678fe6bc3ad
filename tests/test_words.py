from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from sluiceway.functions import text
from sluiceway.jobs import words
from sluiceway.sources.text import write_whole_files
from tests.comparing import assert_rows, list_data_files, collect_rows, read_table_rows

EXPECTED_TOKENS = {
    "a b a": ["a", "b", "a"],
    "a  b": ["a", "", "b"],
    " a": ["", "a"],
    "b  ": ["b"],
    "": [""],
    "   ": [],
    "A a,": ["A", "a,"],
    "a\tb": ["a\tb"],
    "é 词 é": ["é", "词", "é"],
}


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def test_split_words_splits_on_each_space(spark):
    assert apply(spark, text.split_words, EXPECTED_TOKENS) == EXPECTED_TOKENS


def test_split_lines_handles_all_line_endings(spark):
    expected = {
        "a\r\nb\rc\nd": ["a", "b", "c", "d"],
        "": [],
        "\n": [""],
        "a\n\r": ["a", ""],
    }
    assert apply(spark, text.split_lines, expected) == expected


def test_error_text_splits_into_headline_and_traceback(spark):
    cases = {
        "boom\n at a\n at b\n": ("boom", [" at a\n", " at b\n"]),
        "\t boom \r\n": ("boom", []),
        "": ("", []),
        "\nx": ("", ["x"]),
        None: (None, None),
    }
    assert apply(spark, text.error_headline, cases) == {
        k: v[0] for k, v in cases.items()
    }
    assert apply(spark, text.error_traceback, cases) == {
        k: v[1] for k, v in cases.items()
    }


def test_word_counts_are_saved_to_single_file_and_never_overwritten(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("\ufeff" + "\n".join(EXPECTED_TOKENS), "utf-8")
    expected = {"a": 4, "b": 3, "": 3, "é": 2, "A": 1, "a,": 1, "a\tb": 1, "词": 1}

    assert_rows(
        words.count_words_in_folder(spark, str(input_dir), str(output_dir)),
        expected.items(),
    )
    (file_name,) = list_data_files(output_dir)
    lines = (output_dir / file_name).read_text("utf-8").splitlines()
    assert sorted(lines) == sorted(
        f"({word},{count})" for word, count in expected.items()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        words.count_words_in_folder(spark, str(input_dir), str(output_dir))


def test_write_whole_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain file name"):
        write_whole_files(
            spark.range(1), F.lit("../x"), F.lit(""), str(tmp_path / "out")
        )


def test_frequent_word_estimates_are_within_error_bounds(setting):
    texts = [row["file_text"] for row in read_table_rows(setting[1], "text_files")]
    exact_counts = Counter(
        word for content in texts for word in re.findall("[^ \n\r]+", content)
    )
    total = exact_counts.total()
    result_rows = collect_rows(words.frequent_words(*setting))

    assert {row[0] for row in result_rows} >= {
        w for w, n in exact_counts.items() if n > 0.005 * total
    }
    for word, estimate, total_words in result_rows:
        assert total_words == total and exact_counts[word] >= 0.0025 * total
        assert abs(estimate - exact_counts[word]) <= 0.0025 * total

"""Test that corpus jobs do not fail on a synthetic document containing invalid UTF-8."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluiceway.llm.decontamination import find_leaks
from sluiceway.llm.fingerprints import add_fingerprints
from sluiceway.llm.language import identify_language, train_language_model
from sluiceway.llm.packing import tokenize_into_pieces
from sluiceway.llm.personal_data import find_personal_data
from sluiceway.llm.repeated_passages import deduplicate_passages
from tests.comparing import assert_rows, collect_rows
from tests.llm.test_packing import TOKENIZER_FILE

OPERATORS = {
    "personal data": find_personal_data,
    "fingerprints": add_fingerprints,
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
    "repeats": lambda docs: deduplicate_passages(docs, window=2),
    "pieces": lambda docs: tokenize_into_pieces(docs, TOKENIZER_FILE, end_id=2),
    "leaks": lambda docs: find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_treats_invalid_utf8_as_replacement_characters(spark, name):
    def run_operator(text):
        columns = {"text": F.lit(text).cast("string"), "lang": F.lit("en")}
        docs = spark.range(0, 2, numPartitions=1).toDF("doc_id").withColumns(columns)
        return OPERATORS[name](docs).drop("text")

    invalid_utf8 = b"one \xff two a@b.example three\xc3"
    assert_rows(
        run_operator(invalid_utf8),
        collect_rows(run_operator(invalid_utf8.decode(errors="replace"))),
    )

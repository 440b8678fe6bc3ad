from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import language
from sluiceway.llm.language import identify_language, train_language_model
from sluiceway.llm.queries import predicted_languages
from tests.comparing import collect_rows, read_table_rows
from tests.llm.corpus import documents, make_edge_case_rows

TRAINING_ROWS = [
    ("en", "The cat, the hat."),
    ("en", "that"),
    ("de", "Die Katze"),
    ("ru", "Это кошка"),
]


def create_training_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def grams(text):
    normalized = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )


def test_scores_match_naive_bayes_posteriors(spark):
    ignored_rows = [(None, "the"), ("xx", None), ("xx", "12 !")]
    model = train_language_model(
        create_training_df(spark, TRAINING_ROWS + ignored_rows),
        3,
        bucket_bits=20,
        smoothing=1,
    )
    assert model.languages == ("de", "en", "ru")

    def compute_joint_likelihood(lang, text):
        texts = [
            training_text for label, training_text in TRAINING_ROWS if label == lang
        ]
        counts = sum(map(grams, texts), Counter())
        probabilities = (
            (counts[gram] + 1) / (counts.total() + 2**20)
            for gram in grams(text).elements()
        )
        return len(texts) * math.prod(probabilities)

    predictions_df = identify_language(
        documents(spark, enumerate(["at", "KATZE!", "ко", "e", "z"])), model
    )
    for text, predicted, score in collect_rows(
        predictions_df.select("text", "lang_pred", "score")
    ):
        joint_likelihoods = {
            lang: compute_joint_likelihood(lang, text) for lang in model.languages
        }
        assert predicted == max(joint_likelihoods, key=joint_likelihoods.get)
        assert score == pytest.approx(
            joint_likelihoods[predicted] / sum(joint_likelihoods.values()), rel=1e-4
        )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    results = collect_rows(predicted_languages(spark, medium_dir))
    assert sorted(row[0] for row in results) == sorted(labels)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in results
    )
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in results
                if held_out
            ]
        )
        > 0.97
    )


def test_texts_without_letters_are_undetermined(strained):
    rows = make_edge_case_rows()
    model = train_language_model(create_training_df(strained, TRAINING_ROWS))
    predictions_df = identify_language(
        documents(strained, rows).withColumn("score", F.lit("x")), model
    )
    results = collect_rows(predictions_df.select("text", "lang_pred", "score"))
    assert len(results) == len(rows)
    for text, predicted, score in results:
        has_letter = any(map(str.isalpha, text or ""))
        assert (predicted != "und") == has_letter == (0 < score <= 1)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same")])
    tied_model = train_language_model(
        create_training_df(spark, [("b", "same"), ("a", "same")])
    )
    empty_model = train_language_model(create_training_df(spark, []))
    assert collect_rows(
        identify_language(docs, tied_model).select("lang_pred", "score")
    ) == [("a", 0.5)]
    assert collect_rows(
        identify_language(docs, empty_model).select("lang_pred", "score")
    ) == [("und", 0)]
    assert not collect_rows(identify_language(documents(spark, []), tied_model))


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2 << language.BUCKET_BITS)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(create_training_df(spark, TRAINING_ROWS))

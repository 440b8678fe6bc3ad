from __future__ import annotations

import random

from pyspark.sql import functions as F

from sluiceway.llm.fingerprints import (
    SIGNATURE_HASHES,
    PhraseParser,
    add_fingerprints,
    estimate_jaccard,
)
from tests.comparing import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, random_words
from tests.made_up import random_text


def phrases(text):
    return set(PhraseParser().parse(text).phrases)


def test_parser_emits_shortest_unseen_phrases():
    assert phrases("aababbaba🙂") == {"a", "ab", "abb", "aba", "🙂"}
    assert phrases("aaaa") == {"a", "aa"} and phrases("") == set()


def test_fingerprint_is_independent_of_previously_parsed_text():
    rng = random.Random(1)
    parser = PhraseParser()
    text = ""
    for _ in range(1000):
        text = text[: rng.randint(0, 60)] + random_text(rng, list("ab\0🙂"), most=20)
        assert parser.parse(text).signature(99) == PhraseParser().parse(text).signature(
            99
        )


def test_jaccard_estimate_approximates_phrase_set_similarity(spark):
    rng = random.Random(2)
    pairs = [("", ""), (None, ""), ("", "a"), ("abab", "abab"), ("abab", "abba")]
    for size in (20, 300, 3000):
        words = random_words(rng, size)
        for n_shared in (0, size // 3, 2 * size // 3, size):
            pairs.append(
                (
                    " ".join(words),
                    " ".join(words[:n_shared] + random_words(rng, size - n_shared)),
                )
            )
    fingerprints_df = add_fingerprints(
        spark.createDataFrame(pairs, "a string, b string"), x="a", y="b"
    )
    for a, b, estimate in collect_rows(
        fingerprints_df.select("a", "b", estimate_jaccard(F.col("x"), F.col("y")))
    ):
        phrases_a = phrases(a or "")
        phrases_b = phrases(b)
        exact = (
            len(phrases_a & phrases_b) / len(phrases_a | phrases_b)
            if phrases_a | phrases_b
            else 1
        )
        assert abs(estimate - exact) <= (
            0.1 if len(phrases_a | phrases_b) > SIGNATURE_HASHES else 0
        )


def test_edge_case_rows_get_one_fingerprint_per_text(strained):
    rows = make_edge_case_rows()
    docs = documents(strained, rows).withColumn("fingerprint", F.lit(1))
    results = collect_rows(add_fingerprints(docs).select("text", "fingerprint"))
    fingerprint_by_text = dict(results)
    assert len(results) == len(rows) and len(set(results)) == len(fingerprint_by_text)
    assert fingerprint_by_text[None] == fingerprint_by_text[""] == ""
    assert max(map(len, fingerprint_by_text.values())) == 8 * SIGNATURE_HASHES
    assert not collect_rows(add_fingerprints(documents(strained, [])))

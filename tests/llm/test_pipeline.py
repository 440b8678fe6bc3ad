from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluiceway.session import cut_lineage
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    random_words,
    words_of,
)
from tests.llm.test_packing import expected_pieces, collect_validated_sequences

STAGES = dict(corpus_pipeline.STAGES)
JUNK, COPY, NEAR_COPY, LEAK, PRIVATE = range(100, 105)


def write_corpus(data_dir, texts, high_quality_ids, benchmark_texts):
    id_type, text_type = pa.int64(), pa.string()
    tables = {
        "documents": {
            "doc_id": pa.array(list(texts), id_type),
            "text": pa.array(list(texts.values()), text_type),
            "n_chars": pa.array(list(map(len, texts.values())), id_type),
        },
        "labels": {
            "doc_id": pa.array(high_quality_ids, id_type),
            "quality": pa.repeat(1, len(high_quality_ids)),
            "toxic": pa.nulls(len(high_quality_ids), id_type),
        },
        "benchmark": {
            "item_id": pa.nulls(len(benchmark_texts), id_type),
            "text": pa.array(benchmark_texts, text_type),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    vocabulary = random_words(rng, 20)
    words = {n: rng.choices(vocabulary, k=300) for n in [*range(60), LEAK, PRIVATE]}
    words |= {
        JUNK: ["buy", "!!!"] * 4000,
        COPY: words[1],
        NEAR_COPY: apply_random_edits(rng, words[2], 1),
    }
    # Synthetic email address.
    words[PRIVATE].append("ann@mail.example")
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    data_dir = write_corpus(
        tmp_path, texts, range(0, 60, 2), [" ".join(words[LEAK][100:140])]
    )

    stage_outputs = []

    def capture_stage_output(df):
        stage_outputs.append(cut_lineage(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "cut_lineage", capture_stage_output)
    packed_df = corpus_pipeline.run(spark, data_dir)
    for name, docs_df, removed_ids in zip(
        STAGES, stage_outputs, [[JUNK], [COPY, NEAR_COPY], [LEAK], []]
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        if name == "personal_data":
            texts[PRIVATE] = texts[PRIVATE].replace("ann@mail.example", "<EMAIL>")
        assert sorted(collect_rows(docs_df)) == sorted(
            (n, text, len(text)) for n, text in texts.items()
        )

    pieces = collect_rows(packed_df.select("doc_id", "piece", "start", "length", "ids"))
    assert sorted(pieces) == sorted(expected_pieces(list(texts.items()), 1024))
    assert collect_validated_sequences(packed_df, 1024)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(spark, tmp_path, name):
    rows = make_edge_case_rows(long_words=20_000)
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    result_df = STAGES[name](spark, docs_df, write_corpus(tmp_path, {}, [], []))
    expected_counts = {
        "quality": sum(bool(words_of(text)) for _, text in rows),
        "near_duplicates": len({tuple(words_of(text)) for _, text in rows}),
    }
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        output_rows = collect_rows(result_df.select("text", *CLASHING_COLUMNS))
        assert [list(row[1:]) for row in output_rows] == [
            CLASHING_COLUMNS
        ] * expected_counts.get(name, len(rows))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert not collect_rows(
        corpus_pipeline.run(spark, write_corpus(tmp_path, {}, [], []))
    )

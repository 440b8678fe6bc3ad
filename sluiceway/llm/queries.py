"""Queries that apply this package's operators to the full corpus tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``, ``toxic``) for a subset of documents, ``benchmark`` (``item_id``,
``text``) and ``pages`` (``page_id``, ``url``, ``html``). A ``..._SQL`` constant is the DuckDB
reference implementation that tests compare the corresponding query against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    token_store,
    url_filter,
)
from sluiceway.llm.tokens import get_tokenizer_path
from sluiceway.llm.url_filter import ALLOW, BLOCK, Rule
from sluiceway.operators.joins import skew_join
from sluiceway.operators.sizing import repartition_if_small
from sluiceway.session import make_scratch_path

STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 2
LANGUAGE_FOLDS = 5

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Keywords that flag a URL as adult content, gambling, drug sales or advertising.
UNWANTED_URL_WORDS = (
    *("adult", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_high_quality_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality and not labelled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in each document.

    ``spans`` lists all of it as ``kind:start:end``, and ``base_sha256`` is the digest of that list
    for e-mail addresses, IP addresses, cards and phone numbers alone.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    base_kinds = personal_data.BASE_KINDS
    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% ``held_out`` fold."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold == 0)
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and return each document's position and checksum."""
    store_dir = output or make_scratch_path(spark, "token_store")
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(STORE_VOCABULARY, tokenizer_dir)
    token_store.write_token_store(docs, store_dir, tokenizer_path, STORE_END_ID)
    stored_tokens = token_store.read_token_store(spark, store_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining text."""
    deduplicated = repeated_passages.deduplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGE_DIGESTS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([md5(array_to_string(words[i : i + 49], ' ')) FOR i IN range(1, len(words) - 48)])
               AS passage
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, or by its path template if no rule matches.

    Pages are unlabelled, so the templates are trained on two weak labels. A page is bad if its URL
    contains a blocklisted keyword. Otherwise, a page whose path ends in the id of a labelled
    document is bad if that document is low quality or toxic.
    """
    labels = read_corpus_table(spark, data_dir, "labels")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(is_bad).alias("shows_bad_text")
    )
    _, path = url_filter.parse_host_and_path(F.col("url"))
    doc_id = F.regexp_extract(path, r"/([0-9]++)(?:/|\.html?)?\z", 1).try_cast("long")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    pages_with_labels = skew_join(
        pages.withColumn("doc_id", doc_id), doc_labels, ["doc_id"], "left"
    )
    has_unwanted_word = F.col("url").rlike(
        f"(?i)(?<![a-z])(?:{'|'.join(UNWANTED_URL_WORDS)})(?![a-z])"
    )
    weak_label = F.when(has_unwanted_word, True).otherwise(F.col("shows_bad_text"))
    return url_filter.classify_urls(pages_with_labels, weak_label, URL_RULES)


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality and flag which to ``keep``."""
    docs = _read_documents(spark, data_dir)
    log_ratios = quality.fit_log_ratios(docs, get_high_quality_doc_ids(spark, data_dir))
    return quality.resample(docs, log_ratios).decisions()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicates.assign_similarity_classes(_read_documents(spark, data_dir))


def packed_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return each piece's position and checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(
        _read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the item with the highest coverage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    top_leak = F.try_element_at("leaks", F.lit(-1))
    return decontamination.find_leaks(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        top_leak.item_id.alias("item_id"),
        F.zeroifnull(top_leak.coverage).alias("coverage"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))

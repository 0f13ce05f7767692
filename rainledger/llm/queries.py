"""Named queries that run the operators on a directory of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    get,
    length,
    sha2,
    size,
    sort_array,
    transform,
    translate,
)

from rainledger.llm import kneser_ney, language_id, lm_scoring, pii
from rainledger.llm.decontamination import find_contamination
from rainledger.llm.exact_dedup import ExactDeduplicator
from rainledger.llm.html_extraction import extract_main_text
from rainledger.llm.mixing import MixResult, mix_sources, assign_schedules_round_robin
from rainledger.llm.ngrams import WordSource
from rainledger.llm.quality import classify_quality, sample_trusted_documents
from rainledger.llm.rows import stored
from rainledger.llm.simhash import find_near_duplicate_groups
from rainledger.llm.unigram import unigram_scores
from rainledger.llm.vocabulary import SubwordWordHasher, load_pieces
from rainledger.sources.tables import ParquetTables

# One document in this many is held out from training.
SCORING_FOLDS, LANGUAGE_FOLDS = 10, 5
# All sources start with equal weights and then diverge; the mean weights are 3, 1 and 2.
CURRICULUM = ((2, 3, 4), (2, 0.75, 0.5), (2, 2, 2))


def is_holdout(n_folds: int) -> Column:
    """Flag documents in the first fold. A null id is in no fold and is excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def fit_language_id_model(
    docs: DataFrame, vocabulary: str | None = None
) -> language_id.LanguageModel:
    return language_id.fit(
        docs.where(~is_holdout(LANGUAGE_FOLDS)), load_pieces(vocabulary)
    )


def mix_by_curriculum(docs: DataFrame) -> MixResult:
    return mix_sources(docs, assign_schedules_round_robin(docs, CURRICULUM))


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
):
    """Return each document's log10 probability under the attention model and a unigram baseline."""
    docs = ParquetTables(spark, data_dir)["documents"].select("doc_id", "text")
    held_out = is_holdout(SCORING_FOLDS)
    pieces = load_pieces(vocabulary)
    encoded = stored(lm_scoring.with_token_ids(docs, pieces).drop("text"))
    train_docs = encoded.where(~held_out)
    word_source = WordSource("token_ids", SubwordWordHasher(pieces))
    scored = lm_scoring.with_scores(encoded, lm_scoring.train(train_docs, len(pieces)))
    return unigram_scores(
        scored, train_docs, ["doc_id", "score", "n_subwords"], source=word_source
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(ParquetTables(spark, data_dir)["pages"])
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "repeated_chars", "marked_chars"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = find_near_duplicate_groups(ParquetTables(spark, data_dir)["documents"])
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    tables = ParquetTables(spark, data_dir)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    decisions = (
        ExactDeduplicator(spark, f"{data_dir}/documents.parquet").catch_up().decisions()
    )
    digest = translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256")
    return decisions.select("doc_id", "keep_id", "group_size", "kept", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first training position in the curriculum."""
    usage = mix_by_curriculum(ParquetTables(spark, data_dir)["documents"]).usage()
    return usage.withColumn("first_position", get("positions", 0)).drop("positions")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    tables = ParquetTables(spark, data_dir)
    model = kneser_ney.fit(
        sample_trusted_documents(tables["documents"], tables["labels"])
    )
    return classify_quality(tables["documents"], model, labels=tables["labels"]).drop(
        "row_key"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence PII, and all its spans."""

    def select_spans(*kinds: str) -> Column:
        return concat(*(F.filter("pii", _has_kind(kind)) for kind in kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = ParquetTables(spark, data_dir)["documents"].select("doc_id", "text")
    return pii.with_pii_spans(docs).select(
        "doc_id",
        *(
            size(select_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(select_spans(*pii.HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(select_spans(*pii.PII_KINDS)).alias("spans"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
):
    """Predict each document's language with a model trained without the holdout set."""
    docs = ParquetTables(spark, data_dir)["documents"]
    model = fit_language_id_model(docs, vocabulary)
    predictions = language_id.with_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_holdout(LANGUAGE_FOLDS).alias("held_out"), "language.*"
    )


def _has_kind(kind: str):
    return lambda span: span["kind"] == kind


_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

# DuckDB has no CRC-32, so this query requires a precomputed ``held_out`` column in ``documents``.
UNIGRAM_BASELINE_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS serial, doc_id, held_out,
           list_append(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+'), '') AS tokens
    FROM documents),
tokens AS (SELECT serial, doc_id, held_out, unnest(tokens) AS token FROM docs),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY serial, doc_id, held_out, n
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, is_item, id,
           regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE is_item AND len(words) > 0),
words AS (
    SELECT serial, is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS start,
           unnest(words) AS word
    FROM split),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY serial ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words),
windows AS (
    SELECT serial, is_item, id, n, start, array_to_string(next_words[1:n], ' ') AS passage
    FROM ahead, lengths WHERE len(next_words) >= n AND (NOT is_item OR n = least(n_words, 10))),
hits AS (
    SELECT d.serial, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS place
    FROM windows d JOIN windows b USING (passage) WHERE b.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (serial) WHERE NOT is_item GROUP BY serial, id
"""

EXACT_DUPLICATES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM docs WINDOW copies AS (PARTITION BY content)
"""

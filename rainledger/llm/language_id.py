"""Identify a text's language using one subword unigram model per language.

A text's likelihood is marginalised over all segmentations of its lowercased words, so it does not
depend on a single tokenisation. Subword probabilities are fitted by expectation maximisation (EM),
which also sums over all segmentations.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, struct, when, xxhash64

from rainledger.llm import batches
from rainledger.llm.lattice import Lattice, Trie, build_trie
from rainledger.llm.rows import stored, unique_column_name
from rainledger.llm.words import split_words
from rainledger.sources.sizes import repartition_for_parallelism

UNDETERMINED = "und"
# Caps the broadcast model at 128 MiB (4 bytes per piece per language).
MAX_LANGUAGES = 512
# Interpolation weights for the cross-language mean and the uniform distribution. This smoothing
# limits how much a quotation or an unseen symbol can penalise a language.
POOLED_SHARE, UNIFORM_SHARE = 0.01, 0.001
# Approximate size of each lattice, measured as word bytes times the number of languages.
LATTICE_CELLS = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of shape (pieces, languages), with languages in sorted order."""

    languages: Sequence[str]
    trie: Trie
    log_probabilities: np.ndarray


def fit(
    labelled_df: DataFrame,
    pieces: Sequence[bytes],
    documents_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit the model on rows with non-null ``text`` and ``lang``.

    Languages with more than ``documents_per_language`` rows are downsampled to about that size
    using a hash of ``doc_id`` and ``text``.
    """
    valid_df = labelled_df.select("doc_id", "text", "lang").dropna(
        subset=["lang", "text"]
    )
    doc_counts = dict(sorted(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    languages = list(doc_counts)
    trie = build_trie(pieces)
    if not languages:
        return LanguageModel([], trie, np.zeros((len(pieces), 0), np.float32))

    language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_bucket = pmod(
        xxhash64("doc_id", "text"), lit(list(doc_counts.values()))[language_id]
    )
    sample_df = valid_df.where(sample_bucket < documents_per_language).select(
        "text", language_id.alias("language")
    )
    word_counts_df = repartition_for_parallelism(
        stored(_count_words(repartition_for_parallelism(sample_df)))
    )
    log_probabilities = _smoothed_log_probabilities(
        np.ones((len(pieces), len(languages)))
    )
    for _ in range(iterations):
        log_probabilities = _smoothed_log_probabilities(
            _expected_counts(word_counts_df, trie, log_probabilities)
        )
    return LanguageModel(languages, trie, log_probabilities)


def with_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column of ``lang_pred`` and ``score``, its posterior under a uniform prior.

    Only ``text`` is read. The result is ``und`` with score 0 if the text is null or contains no
    letters, or if the model has no languages. Ties go to the first language in sorted order.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(output_col, undetermined)
    languages = model.languages
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (*model.trie, model.log_probabilities)
    )

    def predict(texts: pa.Array) -> pa.Array:
        *trie_arrays, log_probabilities = broadcast_model.value
        log_likelihoods = text_log_likelihoods(
            texts, Trie(*trie_arrays), log_probabilities
        )
        likelihood_ratios = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        top_languages = pa.array(languages).take(log_likelihoods.argmax(axis=1))
        return batches.to_struct_array(
            lang_pred=top_languages, score=1 / likelihood_ratios.sum(axis=1)
        )

    prediction = batches.map_chunks(
        col("text"), lambda: predict, "lang_pred string, score double"
    )
    language = when(col("text").rlike(r"\p{L}"), prediction).otherwise(undetermined)
    return repartition_for_parallelism(docs).withColumn(output_col, language)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    temp_col = unique_column_name(docs, "language")
    is_target_language = col(temp_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    is_accepted = is_target_language & (col(temp_col)["score"] >= min_score)
    return with_language(docs, model, temp_col).where(is_accepted).drop(temp_col)


def text_log_likelihoods(
    texts: pa.Array, trie: Trie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return log likelihoods of shape (texts, languages), scoring each distinct word once."""
    words = split_words(texts)
    num_languages = log_probabilities.shape[1]
    word_scores = np.empty((num_languages, len(words.distinct)))
    for word_slice, lattice in _iter_lattices(words.distinct, trie, num_languages):
        word_scores[:, word_slice] = lattice.log_likelihoods(log_probabilities).T
    text_indices = batches.lengths_to_parent_indices(words.counts)
    return np.column_stack(
        [
            np.bincount(text_indices, row[words.indexes], len(texts))
            for row in word_scores
        ]
    )


def _iter_lattices(
    words: pa.Array, trie: Trie, num_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    cumulative_cells = np.cumsum(pc.binary_length(words).to_numpy()) * max(
        num_languages, 4
    )
    for start, end in pairwise(
        [*batches.run_starts(cumulative_cells // LATTICE_CELLS), len(words)]
    ):
        yield slice(start, end), Lattice(words[start:end].to_numpy(False), trie)


def _split_by_language(
    task_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in task_batches:
        for language_id in batch["language"].unique().to_pylist():
            yield language_id, batch.filter(pc.equal(batch["language"], language_id))


def _count_words(sample_df: DataFrame) -> DataFrame:
    def count_partition(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language_id, batch in _split_by_language(task_batches):
            for words in map(split_words, batches.iter_chunks(batch["text"])):
                counts = np.bincount(words.indexes)
                columns = [np.full(len(counts), language_id), words.distinct, counts]
                yield pa.record_batch(columns, ["language", "word", "count"])

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "language long, word binary, count long"
    )
    return partial_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )


def _expected_counts(
    word_counts_df: DataFrame, trie: Trie, log_probabilities: np.ndarray
):
    broadcast_model = word_counts_df.sparkSession.sparkContext.broadcast(
        (*trie, log_probabilities)
    )

    def run_e_step(task_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *trie_arrays, current_log_probs = broadcast_model.value
        totals = np.zeros(current_log_probs.shape)
        for language_id, batch in _split_by_language(task_batches):
            counts = batch["count"].to_numpy()
            for word_slice, lattice in _iter_lattices(
                batch["word"], Trie(*trie_arrays), 1
            ):
                totals[:, language_id] += lattice.expected_counts(
                    current_log_probs[:, [language_id]], counts[word_slice]
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "count": totals.flat[flat_indices]}
        )

    totals_df = (
        word_counts_df.mapInArrow(run_e_step, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    sparse_counts = totals_df.toArrow()
    expected_counts = np.zeros(log_probabilities.shape)
    expected_counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    broadcast_model.destroy()
    return expected_counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    unsmoothed = counts / np.maximum(counts.sum(axis=0), 1e-9)
    smoothing = POOLED_SHARE * unsmoothed.mean(
        axis=1, keepdims=True
    ) + UNIFORM_SHARE / len(counts)
    return np.log((1 - POOLED_SHARE - UNIFORM_SHARE) * unsmoothed + smoothing).astype(
        np.float32
    )

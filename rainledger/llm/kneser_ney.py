"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) stored as a table.

With P(w|h) = (count(hw) - discount) / count(h) + backoff(h) * P(w|shorter h), a token's log
probability is the out-of-vocabulary (OOV) log probability plus one term for each observed n-gram
ending at the token and one for each observed context preceding it. Every context is itself an
n-gram of the text, so both kinds of term combine into a single weight per n-gram, and scoring a
document reduces to a join and a sum.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, exp, least, lit, log, xxhash64

from rainledger.llm.ngrams import count_ngrams, sum_weights, word_columns
from rainledger.llm.rows import stored
from rainledger.llm.words import START_MARK, ngram_hash
from rainledger.operators.joins import HotKeyEstimator, lookup_join
from rainledger.sources.folders import Folder
from rainledger.sources.scratch import scratch_folder

# Discounts for counts of 1, 2 and 3+ when the corpus is too small or repetitive to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """Natural-log weights per n-gram, per token and per document."""

    order: int
    weights: DataFrame
    per_token: float
    per_document: float

    def perplexities(
        self, docs: DataFrame, passthrough_cols: Sequence[Column | str] = ("doc_id",)
    ):
        """Return ``passthrough_cols``, ``n_tokens`` (1 for empty text) and ``perplexity`` per row."""
        mean_log_prob = (col("weight_sum") + self.per_document) / col(
            "n_tokens"
        ) + self.per_token
        weight_sums_df = sum_weights(docs, self.weights, self.order, passthrough_cols)
        return weight_sums_df.withColumn("perplexity", exp(-mean_log_prob)).drop(
            "n_matches", "weight_sum"
        )


def fit(docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Fit the model on the full ``text`` column. If the input is empty, every perplexity is 1."""
    with scratch_folder(docs.sparkSession, "counts") as scratch:
        return _fit(docs, order, scratch)


def _fit(docs: DataFrame, order: int, scratch: Folder) -> KneserNeyModel:
    counts_by_order = {order: stored(count_ngrams(docs, order), scratch)}
    for n in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding words.
        counts_by_order[n] = stored(
            counts_by_order[n + 1].groupBy(*word_columns(n)).count(), scratch
        )

    unigrams_df, oov_prob = _build_unigram_level(counts_by_order[1])
    term_dfs = [_select_ngram_weights(unigrams_df, ["w0"], log("gain"))]
    level_df, per_document = unigrams_df, 0.0
    for n in range(2, order + 1):
        word_cols = word_columns(n)
        level_df, contexts_df = _build_interpolated_level(
            counts_by_order[n], level_df, word_cols, scratch
        )
        # The first token's context consists of start markers, so it is not an n-gram of the text.
        is_start = col("w1") == xxhash64(lit(START_MARK))
        per_document += sum(
            math.log(row.backoff) for row in contexts_df.where(is_start).collect()
        )
        term_dfs.append(_select_ngram_weights(level_df, word_cols, log("gain")))
        term_dfs.append(
            _select_ngram_weights(
                contexts_df.where(~is_start), word_cols[:-1], log("backoff")
            )
        )

    terms_by_key = reduce(DataFrame.union, term_dfs).groupBy("key")
    weights_df = terms_by_key.agg(
        F.sum("weight").alias("weight"), F.max("count").alias("count")
    )
    return KneserNeyModel(order, stored(weights_df), math.log(oov_prob), per_document)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams occurring one to four times."""
    num_types = [counts_of_counts.get(count, 0) for count in (1, 2, 3, 4)]
    if not all(num_types):
        return FALLBACK_DISCOUNTS
    scale = num_types[0] / (num_types[0] + 2 * num_types[1])
    discounts = tuple(
        k - (k + 1) * scale * num_types[k] / num_types[k - 1] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _discount(counts_df: DataFrame) -> Column:
    counts_of_counts_df = (
        counts_df.where(col("count") <= 4).groupBy(col("count").alias("times")).count()
    )
    discounts = estimate_discounts(dict(counts_of_counts_df.collect()))
    return element_at(lit(list(discounts)), least("count", lit(3)).cast("int"))


def _build_unigram_level(counts_df: DataFrame) -> tuple[DataFrame, float]:
    """Return unigrams interpolated with a uniform distribution, and the OOV probability."""
    discount = _discount(counts_df)
    total, total_discount, vocabulary_size = counts_df.agg(
        F.sum("count"), F.sum(discount), F.count("*")
    ).first()
    oov_prob = (
        total_discount / total / (vocabulary_size + 1) if vocabulary_size else 1.0
    )
    probability = (col("count") - discount) / (total or 1) + oov_prob
    return (
        counts_df.withColumns(
            {"probability": probability, "gain": probability / oov_prob}
        ),
        oov_prob,
    )


def _build_interpolated_level(
    counts_df: DataFrame,
    lower_order_df: DataFrame,
    word_cols: list[str],
    scratch: Folder,
) -> tuple[DataFrame, DataFrame]:
    """Return n-grams with their probability and its ratio to backoff, and their contexts."""
    discount = _discount(counts_df)
    backoff = (F.sum(discount) / F.sum("count")).alias("backoff")
    contexts_df = counts_df.groupBy(*word_cols[:-1]).agg(
        F.sum("count").alias("count"), backoff
    )
    contexts_df = stored(contexts_df, scratch)
    lower_probs_df = lower_order_df.select(
        *word_cols[1:], col("probability").alias("shorter")
    )
    totals_df = contexts_df.withColumnRenamed("count", "total")
    hot_key_finder = HotKeyEstimator(counts_df, word_cols[:-1], word_cols[1:])
    joined_df = lookup_join(
        counts_df,
        totals_df,
        word_cols[:-1],
        spread_by=word_cols,
        how="inner",
        hot=hot_key_finder,
    )
    joined_df = lookup_join(
        joined_df,
        lower_probs_df,
        word_cols[1:],
        spread_by=word_cols,
        how="inner",
        hot=hot_key_finder,
    )
    backoff_prob = col("backoff") * col("shorter")
    probability = (col("count") - discount) / col("total") + backoff_prob
    level_df = joined_df.select(
        *word_cols,
        "count",
        probability.alias("probability"),
        (probability / backoff_prob).alias("gain")
    )
    return stored(level_df, scratch), contexts_df


def _select_ngram_weights(
    df: DataFrame, word_cols: list[str], weight: Column
) -> DataFrame:
    return df.select(
        ngram_hash(word_cols).alias("key"), weight.alias("weight"), "count"
    )

"""A word unigram model with additive smoothing, used as the baseline for the attention model."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from rainledger.llm.ngrams import WordSource, count_ngrams, sum_weights
from rainledger.llm.rows import stored


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    pseudo_count: float = 0.1,
    source: WordSource = WordSource(),
) -> DataFrame:
    """Score each row of ``docs`` with a unigram model fitted on all of ``train_docs``.

    Returns ``passthrough_cols``, ``n_tokens`` (words plus one end token), ``n_known`` (tokens seen
    in training), ``train_tokens`` and ``base_score`` (the log10 probability). Out-of-vocabulary
    words share one vocabulary entry, so without training text every score is 0.
    """
    counts = stored(count_ngrams(train_docs, 1, source).withColumnRenamed("w0", "key"))
    num_tokens, vocab_size = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    oov_log_prob = math.log10(
        pseudo_count / (num_tokens + pseudo_count * (vocab_size + 1))
    )
    weights = counts.withColumn("weight", log10(col("count") / pseudo_count + 1))
    return (
        sum_weights(docs, weights, 1, passthrough_cols, source)
        .withColumnRenamed("n_matches", "n_known")
        .withColumn("train_tokens", lit(num_tokens).cast("long"))
        .withColumn("base_score", col("weight_sum") + col("n_tokens") * oov_log_prob)
        .drop("weight_sum")
    )

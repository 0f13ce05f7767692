"""Filter documents by per-language perplexity thresholds, using a model of trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from rainledger.llm.kneser_ney import KneserNeyModel
from rainledger.llm.rows import row_key, stored
from rainledger.operators.joins import lookup_join

# Thresholds are computed from a histogram of log perplexity with this many bins per unit.
BINS_PER_NAT = 1000
# Minimum number of labelled documents needed to estimate the fraction of good ones.
MIN_LABELLED = 30


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> DataFrame:
    """Return the documents for at most ``max_documents`` ids whose labels are all good.

    A good label has ``quality`` 1 and ``toxic`` other than 1. Ids are sampled deterministically
    by hash, then broadcast.
    """
    is_good = col("quality").eqNullSafe(1) & ~col("toxic").eqNullSafe(1)
    trusted_ids = (
        labels.groupBy("doc_id").agg(bool_and(is_good).alias("good")).where("good")
    )
    sampled_ids = (
        trusted_ids.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    return stored(
        docs.select("doc_id", "text").join(
            broadcast(sampled_ids), "doc_id", "left_semi"
        )
    )


def classify_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.9,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Flag whether each row's perplexity is at or below its language's quantile threshold.

    The quantile is the fraction of good documents among those in the language with ``labels``,
    which should be a representative sample. A language with too few labels uses the overall rate.
    ``quantile`` is the fallback if there are too few labels overall, or if all are of one class.

    Returns ``doc_id``, ``row_key``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and
    ``keep``. The threshold is the quantile over all rows of the language, rounded up by at most
    0.1%. Ties are kept or dropped together, so a language's only document is kept. Null is
    treated as its own language.
    """
    scored = stored(model.perplexities(docs, ["doc_id", row_key(), "lang"]))
    binned = scored.withColumn(
        "step", ceil(F.round(log("perplexity") * BINS_PER_NAT, 6))
    )
    lang_window = Window.partitionBy("lang")
    histogram = binned.groupBy("lang", "step").count()
    target_quantile = lit(quantile)
    if labels is not None and (
        positive_rates := _compute_positive_rates(scored, labels)
    ):
        lang_rates, overall_rate = positive_rates
        histogram = lookup_join(
            histogram, lang_rates, ["lang"], spread_by=["step"], null_safe=True
        )
        target_quantile = coalesce("good_share", lit(overall_rate))
    thresholds = (
        histogram.withColumn(
            "up_to_here", F.sum("count").over(lang_window.orderBy("step"))
        )
        .withColumn("documents", F.sum("count").over(lang_window))
        .where(col("up_to_here") / col("documents") >= target_quantile)
        .groupBy("lang")
        .agg(F.min("step").alias("last_step"))
    )
    joined = lookup_join(
        binned, stored(thresholds), ["lang"], spread_by=["row_key"], null_safe=True
    )
    return joined.select(
        *scored.columns,
        exp(col("last_step") / BINS_PER_NAT).alias("threshold"),
        (col("step") <= col("last_step")).alias("keep"),
    )


def _compute_positive_rates(
    scored: DataFrame, labels: DataFrame
) -> tuple[DataFrame, float] | None:
    """Return the ``good_share`` of each language with enough labels, and the overall rate.

    Returns None if there are too few labels or only one class. A document is good if every
    non-null ``quality`` for its id is 1. ``toxic`` is ignored, as toxic text can be well written.
    """
    quality_labels = labels.where(col("quality").isNotNull())
    doc_labels = quality_labels.groupBy("doc_id").agg(
        bool_and(col("quality") == 1).alias("good")
    )
    doc_langs = scored.select("doc_id", "row_key", "lang")
    counts = stored(
        lookup_join(
            doc_langs, doc_labels, ["doc_id"], spread_by=["row_key"], how="inner"
        )
        .groupBy("lang")
        .agg(count_if("good").alias("good"), count("*").alias("labelled"))
    )
    n_good, n_labelled = counts.agg(
        *(zeroifnull(F.sum(name)) for name in ("good", "labelled"))
    ).first()
    if n_labelled < MIN_LABELLED or n_good in (0, n_labelled):
        return None
    rate = (col("good") / col("labelled")).alias("good_share")
    return (
        counts.where(col("labelled") >= MIN_LABELLED).select("lang", rate),
        n_good / n_labelled,
    )

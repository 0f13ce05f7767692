"""Order documents for training so that each source follows a weight schedule.

A schedule lists a source's weight at evenly spaced points from the start of training to its end,
with linear interpolation in between. Its integral sets the source's share of the word budget, and
its cumulative integral is the demand for the source's words over time. Each source's documents
are queued in hash order, and a document is scheduled at the time the cumulative demand reaches
its midpoint. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    forall,
    greatest,
    isnan,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    regexp_count,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rainledger.llm.rows import (
    join_by_row_key,
    row_key,
    stored,
    text_or_empty,
    deduplicate_by_row_key,
)
from rainledger.llm.words import WHITESPACE_TOKEN_PATTERN
from rainledger.operators.joins import hot_key_finder_from_counts, lookup_join
from rainledger.operators.ordering import with_global_row_number
from rainledger.sources.sizes import repartition_for_parallelism


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`. Both tables have ``serial``, a unique id per input row.

    ``documents`` has ``row_key``, ``source``, ``size``, ``source_size`` and ``target``. ``order``
    has a row for each use of a document: its 0-based ``epoch``, its ``time`` from 0 to 1, and its
    1-based training ``position``.
    """

    documents: DataFrame
    order: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's training positions and its words ``taken`` over all epochs."""
        usage_stats = self.order.groupBy("serial").agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        return self.documents.join(usage_stats, "serial", "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
            coalesce("positions", array()).alias("positions"),
        )

    def training_set(self, docs: DataFrame) -> DataFrame:
        """Return the mixed ``docs`` with ``epoch`` and ``position``, range-sorted by position."""
        samples = self.order.select("row_key", "source", "epoch", "position")
        columns = dict.fromkeys([*docs.columns, "epoch", "position"])
        sampled_docs = join_by_row_key(
            deduplicate_by_row_key(docs, self.documents), samples
        )
        return sampled_docs.select(*(f"`{name}`" for name in columns)).orderBy(
            "position"
        )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with null last."""
    sources = with_global_row_number(
        stored(docs.select("source").distinct()), asc_nulls_last("source")
    )
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = ((col("position") - 1) % len(schedules)).cast("int")
    return sources.select("source", choices[schedule_index].alias("schedule"))


def mix_sources(
    docs: DataFrame, schedules: DataFrame, budget: float = 1.5, max_epochs: int = 2
) -> MixResult:
    """Sample ``budget`` times the word count of ``docs``, for up to ``max_epochs`` per document.

    ``schedules`` has one row per ``source``, whose ``schedule`` holds two or more non-negative
    weights. Null is treated as its own source, and sources without a schedule are excluded. A
    source's shortfall is redistributed to the others by weight. Documents are never split, so a
    source misses its target by at most half a document, and documents without words are never
    scheduled. Duplicate rows count as separate documents. The result is deterministic regardless
    of input partitioning.
    """
    size = regexp_count(text_or_empty(), lit(WHITESPACE_TOKEN_PATTERN)).cast("long")
    doc_sizes = stored(
        repartition_for_parallelism(docs.select("doc_id", "text", "source")).select(
            monotonically_increasing_id().alias("serial"),
            row_key(),
            "source",
            size.alias("size"),
        )
    )
    sources = stored(
        _with_targets(_summarize_sources(doc_sizes, schedules), budget, max_epochs)
    )
    hot_key_finder = hot_key_finder_from_counts(sources, ["source"], "rows")
    documents = lookup_join(
        doc_sizes, sources, ["source"], ["row_key"], null_safe=True, hot=hot_key_finder
    )

    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    samples = (
        _with_queue_offsets(documents.where(col("size") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .where(midpoint <= col("target"))
        .withColumn("time", _inverse_demand_cdf(midpoint / col("target")))
        .select("serial", "row_key", "source", "size", "epoch", "time")
    )
    return MixResult(
        documents,
        with_global_row_number(stored(samples), "time", "source", "row_key", "serial"),
    )


def _summarize_sources(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, cumulative schedule integral ``demand`` and mean ``weight``."""
    schedule = col("schedule")
    n_segments = array_size(schedule) - 1
    is_valid = (n_segments > 0) & forall(
        schedule, lambda weight: (weight >= 0) & ~isnan(weight)
    )
    validated = when(is_valid, schedule.cast("array<double>")).otherwise(
        raise_error("A schedule needs two or more weights, none of them negative.")
    )
    demand = aggregate(
        sequence(lit(1), n_segments),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (schedule[i - 1] + schedule[i]) / 2
        ),
    )
    valid_schedules = schedules.select(
        col("source").alias("scheduled"), validated.alias("schedule")
    )
    return stored(
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("rows"))
        .join(valid_schedules, col("source").eqNullSafe(col("scheduled")), "left")
        .withColumn("demand", demand)
        .withColumn("weight", zeroifnull(col("demand")[n_segments] / n_segments))
        .drop("scheduled")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` word counts by water-filling: split the budget by weight, up to each cap."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            # Sum as decimal so the result does not depend on row order.
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= level
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * level)
            )
        level = next_level


def _with_queue_offsets(documents: DataFrame) -> DataFrame:
    """Add ``offset``, the number of words that precede a document in its source's queue.

    A source of n documents is hashed into about sqrt(n) buckets, so neither the prefix sums
    within a bucket nor those across buckets put many rows into one task.
    """
    row_hash = xxhash64("row_key")
    bucketed = documents.withColumn(
        "stretch", struct("source", pmod(row_hash, ceil(sqrt("rows"))).alias("number"))
    )
    source_window = Window.partitionBy("stretch.source").orderBy("stretch.number")
    bucket_offsets = (
        bucketed.groupBy("stretch")
        .agg(F.sum("size").alias("words"))
        .select(
            "stretch",
            (F.sum("words").over(source_window) - col("words")).alias("start"),
        )
    )
    bucket_window = Window.partitionBy("stretch").orderBy(row_hash, "row_key", "serial")
    offset = col("start") + F.sum("size").over(bucket_window) - col("size")
    return bucketed.join(bucket_offsets, "stretch").withColumn("offset", offset)


def _inverse_demand_cdf(fraction: Column) -> Column:
    """Return the time in [0, 1] at which a source's demand reaches ``fraction`` of its total."""
    demand = col("demand")
    schedule = col("schedule")
    n_segments = array_size(demand) - 1
    target_demand = fraction * demand[n_segments]
    segment = (
        array_size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1
    )
    remaining = target_demand - demand[segment]
    w0 = schedule[segment]
    w1 = schedule[segment + 1]
    # Solve w0 * x + (w1 - w0) * x^2 / 2 = remaining, in a form that also holds if w1 = w0.
    sqrt_discriminant = sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remaining, lit(0.0)))
    return (segment + 2 * remaining / (w0 + sqrt_discriminant)) / n_segments

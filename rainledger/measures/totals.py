"""Compute catalog measures with a single aggregation of the fact table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, lit, when

from rainledger.functions.numbers import zero_if_null
from rainledger.measures.catalog import ORDERS, Measure, Total
from rainledger.measures.slicing import Filters, build_predicate
from rainledger.operators.joins import HotKeyEstimator, lookup_join
from rainledger.sources.scratch import materialize

Measures = Mapping[str, Measure]

# Columns with at most a few dozen distinct values at any scale, so a window can safely span them.
LOW_CARDINALITY_COLUMNS = frozenset(
    {
        "category_group",
        "is_late",
        "is_rainy",
        "is_weekend",
        "main_category",
        "period_of_day",
        "region",
        "season",
        "temp_band",
        "weather_category",
    }
)


def aggregate_measures(
    fact: DataFrame,
    measures: Measures,
    by: Sequence[str] = (),
    where: Filters | None = None,
    extra_results: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute the measures for each combination of ``by`` that has orders matching ``where``.

    ``extra_results`` are grouped by the same columns and are outer-joined into the output.
    Groups with no matching orders are dropped last, so that they still contribute to totals
    that span multiple groups.
    """
    aliases = _assign_total_aliases(measures)
    has_orders = col(aliases[ORDERS]) > 0 if by else lit(True)
    totals_df = _group_totals(fact, aliases, by, where or {}).withColumn(
        "_shown", has_orders
    )
    extra_dfs = [df.withColumn("_shown", lit(True)) for df in extra_results]
    extra_cols = [name for df in extra_results for name in df.columns if name not in by]
    groups = _roll_up_totals(
        null_safe_outer_join([totals_df, *extra_dfs], by), aliases, by
    )
    return groups.where("_shown").select(
        *by, *_measure_exprs(measures, aliases), *extra_cols
    )


def cube_measures(fact: DataFrame, measures: Measures, by: Sequence[str]) -> DataFrame:
    """Compute the measures for every subset of ``by``; ``level`` is a bitmask of omitted columns.

    Orders are pre-aggregated to the finest grain, so the cube expands groups rather than orders.
    """
    aliases = _assign_total_aliases(measures)
    overridden_cols = [
        name for name in by if not all(total.follows(name) for total in aliases)
    ]
    if overridden_cols:
        raise ValueError(
            f"Cannot cube by {overridden_cols}: a requested measure overrules them"
        )
    return (
        _group_totals(fact, aliases, by, {})
        .cube(*by)
        .agg(
            grouping_id().cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in aliases.values()),
        )
        .select("level", *by, *_measure_exprs(measures, aliases))
    )


def null_safe_outer_join(dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join on ``by`` using a union and a single aggregation."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    value_cols = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(*(F.max(name).alias(name) for name in value_cols))


def _measure_exprs(measures: Measures, aliases: Mapping[Total, str]) -> list[Column]:
    def resolve_total(total: Total) -> Column:
        # Rows that exist only in another joined result have null counts.
        column = col(aliases[total])
        return zero_if_null(column) if total.aggregate is count else column

    return [
        measure.formula(*map(resolve_total, measure.totals)).alias(name)
        for name, measure in measures.items()
    ]


def _group_totals(
    fact: DataFrame, aliases: Mapping[Total, str], by: Sequence[str], where: Filters
) -> DataFrame:
    """Aggregate totals, pushing shared filters to the scan and applying the rest per aggregate."""
    common = {
        name: where[name] for name in where if all(t.follows(name) for t in aliases)
    }
    deferred = {name: where[name] for name in where if name not in common}
    return (
        fact.where(build_predicate(common))
        .groupBy(*by)
        .agg(
            *(
                _aggregate_expr(total, deferred).alias(name)
                for total, name in aliases.items()
            )
        )
    )


def _assign_total_aliases(measures: Measures) -> dict[Total, str]:
    totals = [
        ORDERS,
        *(total for measure in measures.values() for total in measure.totals),
    ]
    return {
        total: f"_total_{index}" for index, total in enumerate(dict.fromkeys(totals))
    }


def _aggregate_expr(total: Total, where: Filters) -> Column:
    filters = {name: where[name] for name in where if total.follows(name)} | dict(
        total.own_filters
    )
    value = col(total.column) if total.column else lit(1)
    return total.aggregate(when(build_predicate(filters), value) if filters else value)


def _roll_up_totals(
    groups: DataFrame, aliases: Mapping[Total, str], by: Sequence[str]
) -> DataFrame:
    """Roll up each total across the grouping columns that it ignores or overrides.

    A window is used when it spans a bounded number of groups. Otherwise, as for revenue share by
    city, the groups are materialized and summed in a second, parallel aggregation.
    """
    windows, joins = {}, defaultdict(list)
    for total, name in aliases.items():
        keys = tuple(filter(total.follows, by))
        rollup_cols = set(by) - set(keys)
        if rollup_cols - LOW_CARDINALITY_COLUMNS:
            joins[keys].append(name)
        elif rollup_cols:
            windows[name] = F.sum(name).over(Window.partitionBy(*keys))

    result = materialized = materialize(groups) if joins else groups
    for keys, names in joins.items():
        subtotals = materialized.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in names)
        )
        if keys:
            base_df = result.drop(*names)
            estimator = HotKeyEstimator(materialized, keys)
            result = lookup_join(
                base_df, subtotals, keys, by, null_safe=True, hot=estimator
            )
        else:
            result = result.withColumns(
                {name: subtotals.select(name).scalar() for name in names}
            )
    return result.withColumns(windows)

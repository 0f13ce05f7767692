"""Measures computed from per-category aggregates within each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    desc_nulls_last,
    rank,
    when,
)

from rainledger.functions.numbers import as_double, sum_money
from rainledger.measures.slicing import Filters, build_predicate


def top_categories(
    fact: DataFrame, by: Sequence[str] = (), where: Filters | None = None
) -> DataFrame:
    """Return each group's highest-revenue category, with one row each for ties to the cent."""
    keys = _with_category(by)
    rank_window = Window.partitionBy(*by).orderBy(desc_nulls_last("revenue"))
    return (
        fact.where(build_predicate(where or {}))
        .groupBy(*keys)
        .agg(sum_money(col("order_revenue")).alias("revenue"))
        .withColumn("place", rank().over(rank_window))
        .where("place = 1")
        .select(*keys, as_double(col("revenue")).alias("total_revenue"))
    )


def top_category(
    fact: DataFrame, by: Sequence[str] = (), where: Filters | None = None
) -> DataFrame:
    """Return each group's :func:`top_categories` as one comma-separated string."""
    names = array_join(array_sort(collect_list("main_category")), ", ")
    label = when(count("main_category") > 0, names)
    return top_categories(fact, by, where).groupBy(*by).agg(label.alias("top_category"))


def category_mean_rain(
    fact: DataFrame, by: Sequence[str] = (), where: Filters | None = None
) -> DataFrame:
    """Return the count and unweighted mean of each group's non-null category rainfall means."""
    return (
        fact.where(build_predicate(where or {}))
        .groupBy(*_with_category(by))
        .agg(avg("rain_mm").alias("mean_rain"))
        .groupBy(*by)
        .agg(
            count("mean_rain").alias("categories"),
            avg("mean_rain").alias("category_mean_rain"),
        )
    )


def _with_category(by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*by, "main_category"]))

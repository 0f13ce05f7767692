"""Dimension attributes and predicates for grouping and filtering measures."""

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from rainledger.functions.commerce import category_group
from rainledger.operators import star
from rainledger.operators.features import with_features

# A filter is a collection of allowed values (None matches null) or a predicate on the column.
Filter = Collection | Callable[[Column], Column]
Filters = Mapping[str, Filter]

# Attributes of the date dimension, null for orders outside the calendar. ``season`` and
# ``is_weekend`` always refer to the fact table's columns.
CALENDAR_COLUMNS = frozenset({"date", *star.DATE_ATTRIBUTES} - {"season", "is_weekend"})

# Maps each dimension attribute to its key column in the fact table.
DIMENSION_KEYS = {
    **dict.fromkeys(CALENDAR_COLUMNS, "purchase_date"),
    **dict.fromkeys(star.WEATHER_ATTRIBUTES, "weather_category"),
    "category_group": "main_category",
}


def build_predicate(filters: Filters) -> Column:
    """Build a predicate that matches rows satisfying all filters."""
    condition = lit(True)
    for name, filter_spec in filters.items():
        condition &= _column_predicate(filter_spec, col(name))
    return condition


def _column_predicate(filter_spec: Filter, column: Column) -> Column:
    if callable(filter_spec):
        return filter_spec(column)
    if isinstance(filter_spec, str):
        raise TypeError(f"A filter is a collection of values; write [{filter_spec!r}]")
    is_allowed = column.isin([value for value in filter_spec if value is not None])
    return is_allowed | column.isNull() if None in filter_spec else is_allowed


def with_attributes(
    fact: DataFrame,
    names: Iterable[str],
    calendar: star.Calendar = star.DEFAULT_CALENDAR,
) -> DataFrame:
    """Add the features and dimension attributes listed in ``names``, without a shuffle."""
    spark = fact.sparkSession
    missing = set(names) - set(fact.columns)
    fact = with_features(fact, sorted(missing))
    if missing & CALENDAR_COLUMNS:
        fact = star.attach_calendar(fact, star.build_date_dimension(spark, calendar))
    if missing.intersection(star.WEATHER_ATTRIBUTES):
        fact = star.attach_weather_attributes(fact, star.build_weather_dimension(spark))
    if "category_group" in missing:
        category = col("main_category")
        group = when(category.isNotNull(), category_group(category))
        fact = fact.withColumn("category_group", group)
    return fact

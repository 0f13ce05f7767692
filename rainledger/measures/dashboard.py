"""Evaluate any combination of measures by name, as a dashboard visual does."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from rainledger.measures import categories
from rainledger.measures.catalog import MEASURES, select_measures
from rainledger.measures.periods import PERIOD_MEASURES, period_measures
from rainledger.measures.slicing import DIMENSION_KEYS, Filters, with_attributes
from rainledger.measures.totals import aggregate_measures, null_safe_outer_join
from rainledger.operators.star import DEFAULT_CALENDAR, Calendar
from rainledger.sources.scratch import materialize

# Maps each measure to its function and the column it reads in addition to the category.
CATEGORY_MEASURES = {
    "top_category": (categories.top_category, "order_revenue"),
    "category_mean_rain": (categories.category_mean_rain, "rain_mm"),
}

MEASURE_NAMES = (*MEASURES, *PERIOD_MEASURES, *CATEGORY_MEASURES)


def evaluate(
    fact: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return one row per combination of ``by``, with a column for each requested measure.

    ``by`` and ``where`` may name fact columns and attributes of any dimension. ``where`` maps
    a column to its allowed values or to a predicate, as in ``{"season": ["Verão"]}`` or
    ``{"rain_mm": lambda rain: rain > 5}``.

    A measure's own filter overrides the caller's on that column: grouped by ``is_rainy``,
    ``rainy_revenue`` is the same on both rows. Period measures add rows for calendar periods
    without sales.
    """
    where = where or {}
    fact = with_attributes(fact, _required_columns(measures, by, where), calendar)
    additive = select_measures(*(name for name in measures if name in MEASURES))
    periodic = [name for name in measures if name in PERIOD_MEASURES]
    per_category = [name for name in measures if name in CATEGORY_MEASURES]
    if bool(additive) + bool(periodic) + len(per_category) > 1:
        # Each measure type aggregates at its own grain; materialize to run upstream joins once.
        fact = materialize(fact.select(*_required_columns(measures, by, where)))

    dfs = [
        CATEGORY_MEASURES[name][0](fact, by, where).select(*by, name)
        for name in per_category
    ]
    if periodic:
        dfs.append(
            period_measures(fact, periodic, by, where, calendar).select(*by, *periodic)
        )
    if additive:
        return aggregate_measures(fact, additive, by, where, dfs).select(*by, *measures)
    return null_safe_outer_join(dfs, by).select(*by, *measures)


def fact_columns(
    measures: Sequence[str], by: Sequence[str] = (), where: Filters | None = None
) -> list[str]:
    """Return the fact columns that :func:`evaluate` needs, so callers can prune the rest."""
    required = (
        DIMENSION_KEYS.get(name, name)
        for name in _required_columns(measures, by, where or {})
    )
    return list(dict.fromkeys(required))


def _required_columns(
    measures: Sequence[str], by: Sequence[str], where: Filters
) -> list[str]:
    if not measures:
        raise ValueError("Name at least one measure")
    input_cols = (column for name in measures for column in _measure_columns(name))
    return list(dict.fromkeys([*by, *where, *input_cols]))


def _measure_columns(name: str) -> Iterable[str]:
    if name in MEASURES:
        return MEASURES[name].columns()
    if name in PERIOD_MEASURES:
        return "purchase_date", "order_revenue"
    if name in CATEGORY_MEASURES:
        return "main_category", CATEGORY_MEASURES[name][1]
    raise ValueError(
        f"Unknown measure {name!r}; choose from {', '.join(MEASURE_NAMES)}"
    )

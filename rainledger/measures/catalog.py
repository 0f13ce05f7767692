"""Measures derived from sums and counts of orders.

Sums and counts are additive, so any number of these measures need only one aggregation of the
fact table. Subtotals and shares are computed from its result.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainledger.functions.numbers import (
    as_double,
    growth_pct,
    percent,
    quotient,
    ratio,
    sum_money,
)
from rainledger.measures.slicing import Filter, Filters

# The revenue target is 15% above the actual revenue.
TARGET_FACTOR = 1.15


@dataclass(frozen=True, eq=False)
class Total:
    """A sum or count of one column, or a count of orders, evaluated for each report row.

    As in a BI tool, a total can override its filter context (the row's grouping and the report's
    filters): ``own_filters`` replaces the context on its columns, ``ignores`` removes it from its
    columns, and ``only_follows``, if given, removes it from all other columns.
    """

    aggregate: Callable[[Column], Column]
    column: str | None = None
    own_filters: Filters = field(default_factory=dict)
    ignores: tuple[str, ...] = ()
    only_follows: tuple[str, ...] | None = None

    def follows(self, name: str) -> bool:
        """Return whether grouping or filtering by this column applies to the total."""
        if self.only_follows is not None:
            return name in self.only_follows
        return name not in self.own_filters and name not in self.ignores


class Measure:
    """A formula over totals."""

    def __init__(self, formula: Callable[..., Column], *totals: Total):
        self.formula = formula
        self.totals = totals

    def columns(self) -> Iterable[str]:
        """Yield the columns that the measure reads."""
        for total in self.totals:
            yield from filter(None, (total.column, *total.own_filters))


def revenue(**own_filters: Filter) -> Total:
    return Total(sum_money, "order_revenue", own_filters)


def orders(**own_filters: Filter) -> Total:
    return Total(F.count, own_filters=own_filters)


def count(total: Total) -> Measure:
    return Measure(lambda value: value, total)


def amount_measure(total: Total) -> Measure:
    return Measure(as_double, total)


def mean(column: str, **own_filters: Filter) -> Measure:
    """Build a measure that averages a column's non-null values over orders."""
    total = Total(lambda value: F.sum(as_double(value)), column, own_filters)
    return Measure(quotient, total, Total(F.count, column, own_filters))


REVENUE = revenue()
ORDERS = orders()
RAINY_REVENUE = revenue(is_rainy=[True])
DRY_REVENUE = revenue(is_rainy=[False])
LATE_ORDERS = orders(is_late=[True])
SEASON_REVENUE = Total(sum_money, "order_revenue", only_follows=("season",))
ALL_SEASONS_REVENUE = Total(sum_money, "order_revenue", ignores=("season",))
OVERALL_REVENUE = Total(sum_money, "order_revenue", only_follows=())
OVERALL_ORDERS = Total(F.count, only_follows=())


def target_measures(factor: float = TARGET_FACTOR) -> dict[str, Measure]:
    """Build measures for a target of ``factor`` times the actual revenue and its attainment."""

    def target(actual: Column) -> Column:
        return as_double(actual) * factor

    return {
        "revenue_target": Measure(target, REVENUE),
        "target_attainment_pct": Measure(
            lambda actual: percent(actual, target(actual)), REVENUE
        ),
    }


MEASURES = {
    # Sales.
    "total_revenue": amount_measure(REVENUE),
    "total_orders": count(ORDERS),
    "avg_ticket": mean("ticket_medio"),
    "avg_order_value": Measure(ratio, REVENUE, ORDERS),
    "avg_installments": mean("installments"),
    "revenue_share_pct": Measure(percent, REVENUE, OVERALL_REVENUE),
    "order_share_pct": Measure(percent, ORDERS, OVERALL_ORDERS),
    **target_measures(),
    # Weather. Orders without weather data count as dry. Lift compares totals, not daily rates.
    "rainy_revenue": amount_measure(RAINY_REVENUE),
    "dry_revenue": amount_measure(DRY_REVENUE),
    "rain_lift_pct": Measure(growth_pct, RAINY_REVENUE, DRY_REVENUE),
    "rainy_orders_pct": Measure(percent, orders(is_rainy=[True]), ORDERS),
    "electronics_rainy_revenue": amount_measure(
        revenue(main_category=["electronics"], is_rainy=[True])
    ),
    "avg_order_temperature": mean("temp_mean_c"),
    "extreme_heat_orders": count(orders(temp_band=["Muito quente"])),
    "avg_comfort_score": mean("comfort_score"),
    # Seasons.
    "season_revenue": amount_measure(SEASON_REVENUE),
    "season_share_pct": Measure(percent, REVENUE, ALL_SEASONS_REVENUE),
    # Delivery and satisfaction. Early deliveries have negative delays.
    "avg_delay": mean("delivery_delay_days"),
    "rainy_avg_delay": mean("delivery_delay_days", is_rainy=[True]),
    "late_orders": count(LATE_ORDERS),
    "late_orders_pct": Measure(percent, LATE_ORDERS, ORDERS),
    "avg_review": mean("review_score"),
    "satisfaction_score": mean("review_score", review_score=lambda score: score > 0),
}


def select_measures(*names: str) -> dict[str, Measure]:
    return {name: MEASURES[name] for name in names}

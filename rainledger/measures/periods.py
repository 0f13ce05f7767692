"""Period-over-period growth and year-to-date revenue measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    last_day,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    trunc,
    year,
)

from rainledger.functions.numbers import (
    MONEY_TOTAL_TYPE,
    as_double,
    growth_pct,
    sum_money,
)
from rainledger.measures.slicing import CALENDAR_COLUMNS, Filters, build_predicate
from rainledger.operators.star import DATE_ATTRIBUTES, DEFAULT_CALENDAR, Calendar

# The lag of each measure, in months.
PERIOD_MEASURES = {
    "previous_month_revenue": 1,
    "revenue_mom_pct": 1,
    "previous_year_revenue": 12,
    "revenue_yoy_pct": 12,
    "revenue_ytd": 0,
}

# Maps each period column to its calendar attribute. Some are named differently in the fact table.
_PERIOD_COLUMNS = {
    **{name: name for name in CALENDAR_COLUMNS},
    "purchase_date": "date",
    "purchase_year": "year",
    "purchase_month": "month",
    "purchase_year_month": "year_month",
    "purchase_dow": "day_of_week",
}
_DAY_COLUMNS = frozenset({"date", "week", "day_of_week"})


def period_measures(
    fact: DataFrame,
    names: Sequence[str],
    by: Sequence[str],
    where: Filters | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return ``by``, ``total_revenue`` and the named measures, including periods without sales.

    Date columns in ``by``, from the calendar or the fact table, define the periods; the other
    columns identify a time series. Every series with an order in the calendar range is gap-filled,
    so an empty month shows -100% growth and carries the year-to-date total forward. Date filters
    only select the output periods; earlier revenue outside them still counts. All other filters
    apply to every value.
    """
    where = where or {}
    series_keys = [name for name in by if name not in _PERIOD_COLUMNS]
    period_filters = {name: where[name] for name in where if name in _PERIOD_COLUMNS}
    fact_filters = {name: where[name] for name in where if name not in period_filters}
    attributes = {
        name: _PERIOD_COLUMNS[name]
        for name in [*by, *period_filters]
        if name not in series_keys
    }
    lags = sorted({0, *(PERIOD_MEASURES[name] for name in names)})
    grain = _coarsest_grain(frozenset(attributes.values()), lags)
    group_by_date = "date" in map(attributes.get, by)

    purchase_date = col("purchase_date")
    sales = (
        fact.where(calendar.contains(purchase_date) & build_predicate(fact_filters))
        .groupBy(*series_keys, _period_start(purchase_date, grain).alias("period"))
        .agg(sum_money(col("order_revenue")).alias("revenue"))
    )
    ytd_window = Window.partitionBy(*series_keys, year("date")).orderBy("date")
    periods = _build_lagged_series(
        sales, series_keys, lags, grain, calendar, group_by_date
    ).withColumns(
        {
            "to_date": F.sum(_lagged_revenue_name(0)).over(ytd_window),
            **{
                name: _date_attribute(attribute)
                for name, attribute in attributes.items()
            },
        }
    )
    totals = (
        periods.where(build_predicate(period_filters))
        .groupBy(*by)
        .agg(
            *(
                F.sum(_lagged_revenue_name(lag)).alias(_lagged_revenue_name(lag))
                for lag in lags
            ),
            max_by("to_date", "date").alias("to_date"),
        )
    )
    return totals.select(
        *by,
        as_double(col(_lagged_revenue_name(0))).alias("total_revenue"),
        *map(_measure_expr, names),
    )


def _date_attribute(name: str) -> Column:
    return col("date") if name == "date" else DATE_ATTRIBUTES[name](col("date"))


def _lagged_revenue_name(lag_months: int) -> str:
    return f"revenue_{lag_months}_months_back"


def _measure_expr(name: str) -> Column:
    prior_revenue = col(_lagged_revenue_name(PERIOD_MEASURES[name]))
    if name == "revenue_ytd":
        return as_double(col("to_date")).alias(name)
    if name.endswith("_pct"):
        return growth_pct(col(_lagged_revenue_name(0)), prior_revenue).alias(name)
    return as_double(prior_revenue).alias(name)


def _coarsest_grain(attributes: frozenset[str], lags: Sequence[int]) -> str:
    if attributes & _DAY_COLUMNS:
        return "day"
    return "year" if attributes <= {"year"} and 1 not in lags else "month"


def _period_start(day: Column, grain: str) -> Column:
    return day if grain == "day" else trunc(day, grain)


def _build_lagged_series(
    sales: DataFrame,
    series_keys: Sequence[str],
    lags: Sequence[int],
    grain: str,
    calendar: Calendar,
    group_by_date: bool,
) -> DataFrame:
    """Return one row per series and period (``date``), with a revenue column for each lag.

    A series has at most one row per calendar day, so it is safe to collect into an array. Each
    row is then exploded to its own period and to the later periods that reference it, and a
    date spine with null revenue fills the gaps.
    """
    first_period = _period_start(lit(calendar.start.isoformat()).cast("date"), grain)
    last_period = _period_start(lit(calendar.end.isoformat()).cast("date"), grain)

    def build_entries(dates: Column, lag: int, revenue: Column) -> Column:
        fields = lit(lag).alias("lag"), revenue.cast(MONEY_TOTAL_TYPE).alias("revenue")
        return transform(dates, lambda date: struct(date.alias("date"), *fields))

    def expand_lags(sale: Column) -> Column:
        return concat(
            *(
                build_entries(
                    _periods_referencing(sale.period, lag, group_by_date),
                    lag,
                    sale.revenue,
                )
                for lag in lags
            )
        )

    date_spine = build_entries(
        sequence(first_period, last_period, expr(f"interval 1 {grain}")), 0, lit(None)
    )
    return (
        sales.groupBy(*series_keys)
        .agg(collect_list(struct("period", "revenue")).alias("sales"))
        .select(
            *series_keys,
            inline(concat(date_spine, flatten(transform("sales", expand_lags)))),
        )
        .where(col("date") <= last_period)
        .groupBy(*series_keys, "date")
        .agg(
            *(
                expr(f"sum(revenue) filter (where lag = {n})").alias(
                    _lagged_revenue_name(n)
                )
                for n in lags
            )
        )
    )


def _periods_referencing(
    period: Column, lag_months: int, group_by_date: bool
) -> Column:
    """Return the periods that map to ``period`` when shifted back by ``lag_months``.

    Months differ in length. When grouping by date, the lagged date is clamped to the month end,
    so 28 to 31 March all reference 28 February. For longer periods, each prior day counts exactly
    once, so that a full month is always compared with a full month.
    """
    shifted = add_months(period, lag_months)
    if not (group_by_date and lag_months):
        return array(shifted)
    return F.filter(
        sequence(shifted, last_day(shifted)),
        lambda day: add_months(day, -lag_months) == period,
    )

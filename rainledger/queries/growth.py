"""Revenue growth and year-to-date queries by calendar period.

Orders outside the calendar range or without a purchase timestamp are excluded.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from rainledger.measures import fact_columns
from rainledger.measures.periods import period_measures
from rainledger.measures.slicing import Filters
from rainledger.operators.star import DEFAULT_CALENDAR, Calendar
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact


def _evaluate_period_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    by: Sequence[str],
    calendar: Calendar,
    where: Filters | None = None,
) -> DataFrame:
    fact = read_fact(spark, data_dir, *fact_columns(measures, by, where))
    return period_measures(fact, measures, by, where, calendar)


def _periods_sql(group_col: str, period_col: str) -> str:
    """Build the ``periods`` CTE with each group's revenue for every calendar period."""
    return f"""{sql.FACT}, {sql.CALENDAR}, sales AS (
    SELECT {group_col}, calendar.{period_col} AS period, order_revenue
    FROM fact JOIN calendar ON date = purchase_date
), periods AS (
    SELECT {group_col}, period, {sql.REVENUE} AS total_revenue, sum(order_revenue) AS exact_revenue
    FROM (
        FROM sales
        UNION ALL
        SELECT {group_col}, unnest((SELECT list(DISTINCT {period_col}) FROM calendar)), NULL
        FROM (SELECT DISTINCT {group_col} FROM sales))
    GROUP BY ALL
)"""


def _growth_sql(
    group_col: str, period_col: str, period_alias: str, lag: int, measure: str
) -> str:
    return f"""WITH {_periods_sql(group_col, period_col)}
SELECT {group_col}, period AS {period_alias}, total_revenue,
    lag(total_revenue, {lag}) OVER (PARTITION BY {group_col} ORDER BY period)
        AS previous_revenue,
    {sql.growth("total_revenue", "previous_revenue")} AS {measure}
FROM periods"""


def revenue_mom_by_state(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute month-over-month revenue growth per state, including months with no orders."""
    measures = ["previous_month_revenue", "revenue_mom_pct"]
    monthly = _evaluate_period_measures(
        spark, data_dir, measures, ["customer_state", "year_month"], calendar
    )
    return monthly.withColumnRenamed("previous_month_revenue", "previous_revenue")


REVENUE_MOM_BY_STATE_SQL = _growth_sql(
    "customer_state", "year_month", "year_month", 1, "revenue_mom_pct"
)


def revenue_yoy_by_category(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute year-over-year growth in monthly revenue per category."""
    measures = ["previous_year_revenue", "revenue_yoy_pct"]
    monthly = _evaluate_period_measures(
        spark, data_dir, measures, ["main_category", "year_month"], calendar
    )
    return monthly.withColumnRenamed("previous_year_revenue", "previous_revenue")


REVENUE_YOY_BY_CATEGORY_SQL = _growth_sql(
    "main_category", "year_month", "year_month", 12, "revenue_yoy_pct"
)


def annual_growth_by_city(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute annual revenue growth per city; partial years are not annualized."""
    measures = ["previous_year_revenue", "revenue_yoy_pct"]
    yearly = _evaluate_period_measures(
        spark, data_dir, measures, ["customer_city", "year"], calendar
    )
    return yearly.withColumnsRenamed(
        {"year": "purchase_year", "previous_year_revenue": "previous_revenue"}
    )


ANNUAL_GROWTH_BY_CITY_SQL = _growth_sql(
    "customer_city", "year", "purchase_year", 1, "revenue_yoy_pct"
)


def revenue_ytd_by_state(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute year-to-date revenue per state for every calendar date."""
    daily = _evaluate_period_measures(
        spark, data_dir, ["revenue_ytd"], ["customer_state", "date"], calendar
    )
    return daily.withColumnRenamed("date", "purchase_date")


REVENUE_YTD_BY_STATE_SQL = f"""WITH {_periods_sql("customer_state", "date")}
SELECT customer_state, period AS purchase_date, total_revenue,
    (sum(exact_revenue) OVER (PARTITION BY customer_state, year(period) ORDER BY period))::DOUBLE
        AS revenue_ytd
FROM periods"""


def time_measures_under_date_filter(
    spark: SparkSession,
    data_dir: str,
    payment_types: Collection[str] = ("credit_card",),
    first_month: str = "2018-03",
    last_month: str = "2018-08",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute growth and year-to-date revenue for the given payment types and months.

    The payment filter applies to all input rows. The date filter only limits the output, so the
    measures can still use earlier months.
    """
    measures = ["revenue_ytd", "revenue_mom_pct", "revenue_yoy_pct"]
    where = {
        "payment_type": payment_types,
        "year_month": lambda month: month.between(first_month, last_month),
    }
    return _evaluate_period_measures(
        spark, data_dir, measures, ["year_month"], calendar, where
    )


TIME_MEASURES_UNDER_DATE_FILTER_SQL = f"""WITH {sql.FACT}, {sql.CALENDAR}, months AS (
    SELECT calendar.year_month, year, sum(order_revenue) AS revenue
    FROM calendar LEFT JOIN fact ON date = purchase_date AND payment_type = 'credit_card'
    GROUP BY ALL
)
SELECT year_month, revenue::DOUBLE AS total_revenue,
    (sum(revenue) OVER (PARTITION BY year ORDER BY year_month))::DOUBLE AS revenue_ytd,
    {sql.growth("revenue", "lag(revenue) OVER (ORDER BY year_month)")} AS revenue_mom_pct,
    {sql.growth("revenue", "lag(revenue, 12) OVER (ORDER BY year_month)")} AS revenue_yoy_pct
FROM months QUALIFY year_month BETWEEN '2018-03' AND '2018-08'"""

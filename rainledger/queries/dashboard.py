"""Queries that evaluate measures with dashboard groupings and filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rainledger.measures import MEASURE_NAMES, fact_columns
from rainledger.measures.catalog import select_measures
from rainledger.measures.slicing import Filters
from rainledger.measures.totals import cube_measures
from rainledger.operators.star import DEFAULT_CALENDAR, Calendar
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact, build_report
from rainledger.queries.common_sql import FACT, REVENUE

FINE_WARM_DAYS: Filters = {
    "is_rainy": (False,),
    "temp_band": ("Agradável", "Quente"),
    "season": ("Verão", "Outono"),
}


def measure_explorer(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURE_NAMES,
    by: Sequence[str] = ("region", "category_group", "year_month"),
    where: Filters | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build an ad hoc report; defaults to all measures by region, category group and month."""
    return build_report(spark, data_dir, measures, by, where, calendar)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the main measures over region, season, weather and product category.

    ``level`` is the grouping ID: those columns add 8, 4, 2 and 1 respectively when rolled up.
    """
    measures = [
        "total_orders",
        "total_revenue",
        "avg_ticket",
        "avg_review",
        "late_orders_pct",
    ]
    group_cols = ["region", "season", "weather_category", "main_category"]
    fact = read_fact(spark, data_dir, *fact_columns(measures, group_cols))
    return cube_measures(fact, select_measures(*measures), group_cols)


DASHBOARD_CUBE_SQL = f"""WITH {FACT}
SELECT grouping(region, season, weather_category, main_category)::INT AS level,
    region, season, weather_category, main_category, count(*) AS total_orders,
    {REVENUE} AS total_revenue, avg(ticket_medio) AS avg_ticket, avg(review_score) AS avg_review,
    100 * avg(is_late::INT) AS late_orders_pct
FROM fact GROUP BY CUBE (region, season, weather_category, main_category) HAVING count(*) > 0"""


def measures_grouped_by_own_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rain and lateness measures grouped by the same flags they filter on.

    A measure's filter overrides the row's filter context, so the rain measures repeat across
    ``is_rainy``, and ``late_orders_pct`` on on-time rows is late orders per 100 on-time orders.
    """
    measures = [
        "total_orders",
        "total_revenue",
        "rainy_revenue",
        "dry_revenue",
        "rain_lift_pct",
        "rainy_avg_delay",
        "late_orders_pct",
    ]
    return build_report(
        spark, data_dir, measures, by=["customer_state", "is_rainy", "is_late"]
    )


_SAME_STATE = "FROM fact f WHERE f.customer_state IS NOT DISTINCT FROM g.customer_state"
MEASURES_GROUPED_BY_OWN_FILTER_SQL = f"""WITH {FACT}, cells AS (
    SELECT *,
        (SELECT {REVENUE} {_SAME_STATE} AND f.is_late = g.is_late AND f.is_rainy) AS rainy_revenue,
        (SELECT {REVENUE} {_SAME_STATE} AND f.is_late = g.is_late AND NOT f.is_rainy) AS dry_revenue
    FROM (
        SELECT customer_state, is_rainy, is_late, count(*) AS total_orders,
            {REVENUE} AS total_revenue
        FROM fact GROUP BY ALL) g
)
SELECT *, {sql.growth("rainy_revenue", "dry_revenue")} AS rain_lift_pct,
    (SELECT avg(delivery_delay_days) {_SAME_STATE} AND f.is_late = g.is_late AND f.is_rainy)
        AS rainy_avg_delay,
    (SELECT 100 * count(*) {_SAME_STATE} AND f.is_rainy = g.is_rainy AND f.is_late) / total_orders
        AS late_orders_pct
FROM cells g"""


def measures_under_slicers(
    spark: SparkSession, data_dir: str, where: Filters = FINE_WARM_DAYS
) -> DataFrame:
    """Evaluate measures by region and season; each overrides slicers on its own filter columns."""
    measures = [
        "total_revenue",
        "rainy_revenue",
        "electronics_rainy_revenue",
        "extreme_heat_orders",
        "season_revenue",
        "season_share_pct",
    ]
    return build_report(spark, data_dir, measures, ["region", "season"], where)


_SAME_ROW = "FROM fact f WHERE f.region = g.region AND f.season = g.season"
_WARM = "temp_band IN ('Agradável', 'Quente')"
_ALL_SEASONS = (
    f"(SELECT {REVENUE} FROM fact WHERE region = g.region AND {_WARM} AND NOT is_rainy)"
)
MEASURES_UNDER_SLICERS_SQL = f"""WITH {FACT}
SELECT *, (SELECT {REVENUE} {_SAME_ROW} AND {_WARM} AND is_rainy) AS rainy_revenue,
    (SELECT {REVENUE} {_SAME_ROW} AND {_WARM} AND is_rainy AND main_category = 'electronics')
        AS electronics_rainy_revenue,
    (SELECT count(*) {_SAME_ROW} AND temp_band = 'Muito quente' AND NOT is_rainy)
        AS extreme_heat_orders,
    (SELECT {REVENUE} FROM fact WHERE season = g.season) AS season_revenue,
    {sql.percent("total_revenue", _ALL_SEASONS)} AS season_share_pct
FROM (
    SELECT region, season, {REVENUE} AS total_revenue FROM fact
    WHERE {_WARM} AND NOT is_rainy AND season IN ('Verão', 'Outono') GROUP BY ALL) g"""

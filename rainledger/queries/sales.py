"""Sales reports by weather, location and season."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, percentile_approx

from rainledger.functions.numbers import percent
from rainledger.measures.catalog import TARGET_FACTOR, select_measures, target_measures
from rainledger.measures.totals import aggregate_measures, cube_measures
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact, build_report
from rainledger.queries.common_sql import FACT, REVENUE

_SALES = ["total_orders", "total_revenue", "avg_ticket"]
_ORDERS_AND_REVENUE_SQL = f"count(*) AS total_orders, {REVENUE} AS total_revenue"
_SALES_SQL = f"{_ORDERS_AND_REVENUE_SQL}, avg(ticket_medio) AS avg_ticket"
_REVENUE_SHARE_SQL = sql.percent(REVENUE, "sum(sum(order_revenue)) OVER ()")


def sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average ticket per weather category."""
    return build_report(spark, data_dir, _SALES, by=["weather_category"])


SALES_BY_WEATHER_SQL = (
    f"WITH {FACT} SELECT weather_category, {_SALES_SQL} FROM fact GROUP BY ALL"
)


def temperature_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average ticket per region and temperature band.

    Extreme temperature bands are included.
    """
    return build_report(spark, data_dir, _SALES, by=["region", "temp_band"])


TEMPERATURE_BY_REGION_SQL = f"""WITH {FACT}
SELECT region, temp_band, {_SALES_SQL} FROM fact GROUP BY ALL"""


def sales_measures_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average ticket and average order value per city and state."""
    measures = [*_SALES, "avg_order_value"]
    return build_report(
        spark, data_dir, measures, by=["customer_city", "customer_state"]
    )


SALES_MEASURES_BY_CITY_SQL = f"""WITH {FACT}
SELECT customer_city, customer_state, {_SALES_SQL}, {REVENUE} / count(*) AS avg_order_value
FROM fact GROUP BY ALL"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's six headline KPIs as a single row."""
    measures = [
        "total_revenue",
        "avg_ticket",
        "total_orders",
        "rainy_orders_pct",
        "avg_review",
        "late_orders_pct",
    ]
    return build_report(spark, data_dir, measures)


HEADLINE_KPIS_SQL = f"""WITH {FACT}
SELECT {REVENUE} AS total_revenue, avg(ticket_medio) AS avg_ticket, count(*) AS total_orders,
    coalesce(100 * avg(is_rainy::INT), 0) AS rainy_orders_pct, avg(review_score) AS avg_review,
    coalesce(100 * avg(is_late::INT), 0) AS late_orders_pct
FROM fact"""


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and share of total revenue per region."""
    measures = ["total_orders", "total_revenue", "revenue_share_pct"]
    return build_report(spark, data_dir, measures, by=["region"])


REGION_SHARE_SQL = f"""WITH {FACT}
SELECT region, {_ORDERS_AND_REVENUE_SQL}, {_REVENUE_SHARE_SQL} AS revenue_share_pct
FROM fact GROUP BY region"""


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order share, revenue share and average installments per payment type."""
    measures = [
        "total_orders",
        "order_share_pct",
        "total_revenue",
        "revenue_share_pct",
        "avg_installments",
    ]
    return build_report(spark, data_dir, measures, by=["payment_type"])


PAYMENT_MIX_SQL = f"""WITH {FACT}
SELECT payment_type, count(*) AS total_orders,
    100 * count(*) / sum(count(*)) OVER () AS order_share_pct, {REVENUE} AS total_revenue,
    {_REVENUE_SHARE_SQL} AS revenue_share_pct, avg(installments) AS avg_installments
FROM fact GROUP BY payment_type"""


def dry_period_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of dry and rainy days in each season, with subtotals.

    ``level`` is the grouping ID: 0 by season and rain, 1 by season, 2 by rain and 3 overall.
    """
    by = ["season", "is_rainy"]
    fact = read_fact(spark, data_dir, *by, "order_revenue")
    # An unpartitioned window is safe because the cube has at most 15 rows. Its highest grouping
    # level holds the exact grand total.
    grand_total = max_by("total_revenue", "level").over(Window.partitionBy())
    return cube_measures(fact, select_measures("total_revenue"), by).withColumn(
        "revenue_share_pct", percent(col("total_revenue"), grand_total)
    )


DRY_PERIOD_SHARE_SQL = f"""WITH {FACT}
SELECT grouping(season, is_rainy)::INT AS level, season, is_rainy, {REVENUE} AS total_revenue,
    {sql.percent(REVENUE, "(SELECT sum(order_revenue) FROM fact)")} AS revenue_share_pct
FROM fact GROUP BY CUBE (season, is_rainy) HAVING count(*) > 0"""


def season_measures_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per state and season, with the season total and share of state revenue."""
    measures = ["total_revenue", "season_revenue", "season_share_pct"]
    return build_report(spark, data_dir, measures, by=["customer_state", "season"])


SEASON_MEASURES_BY_STATE_SQL = f"""WITH {FACT}
SELECT customer_state, season, {REVENUE} AS total_revenue,
    (sum(sum(order_revenue)) OVER (PARTITION BY season))::DOUBLE AS season_revenue,
    {sql.percent(REVENUE, "sum(sum(order_revenue)) OVER (PARTITION BY customer_state)")}
        AS season_share_pct
FROM fact GROUP BY customer_state, season"""


def heat_measures_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-weighted temperature and extreme-heat order count per state and season."""
    measures = ["total_orders", "avg_order_temperature", "extreme_heat_orders"]
    return build_report(spark, data_dir, measures, by=["customer_state", "season"])


HEAT_MEASURES_BY_STATE_SQL = f"""WITH {FACT}
SELECT customer_state, season, count(*) AS total_orders, avg(temp_mean_c) AS avg_order_temperature,
    count(*) FILTER (temp_mean_c >= 30 AND temp_mean_c < 50) AS extreme_heat_orders
FROM fact GROUP BY ALL"""


def purchase_time_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by time of day, split by the rain and weekend flags."""
    partition_cols = ["is_rainy", "is_weekend"]
    period_sales = build_report(
        spark,
        data_dir,
        ["total_orders", "total_revenue"],
        by=[*partition_cols, "period_of_day"],
    )
    group_total = F.sum("total_orders").over(Window.partitionBy(*partition_cols))
    return period_sales.withColumn(
        "order_share_pct", percent(col("total_orders"), group_total)
    )


PURCHASE_TIME_BY_RAIN_SQL = f"""WITH {FACT}
SELECT is_rainy, is_weekend, period_of_day, {_ORDERS_AND_REVENUE_SQL},
    100 * count(*) / sum(count(*)) OVER (PARTITION BY is_rainy, is_weekend) AS order_share_pct
FROM fact GROUP BY is_rainy, is_weekend, period_of_day"""


def revenue_target_by_month(
    spark: SparkSession, data_dir: str, factor: float = TARGET_FACTOR
) -> DataFrame:
    """Return each month's revenue target (``factor`` times its revenue) and target attainment."""
    fact = read_fact(spark, data_dir, "purchase_year_month", "order_revenue")
    orders = fact.withColumnRenamed("purchase_year_month", "year_month")
    measures = select_measures("total_revenue") | target_measures(factor)
    return aggregate_measures(orders, measures, by=["year_month"])


REVENUE_TARGET_BY_MONTH_SQL = f"""WITH {FACT}
SELECT year_month, {REVENUE} AS total_revenue, total_revenue * 1.15 AS revenue_target,
    {sql.percent("total_revenue", "revenue_target")} AS target_attainment_pct
FROM fact GROUP BY year_month"""


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 ticket size per weather category to show skew the mean hides.

    The estimates use a mergeable sketch with a rank error of 1 in 10,000.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "ticket_medio", [p / 100 for p in percentiles], 10_000
    )
    return (
        read_fact(spark, data_dir, "weather_category", "ticket_medio")
        .where("ticket_medio is not null")
        .groupBy("weather_category")
        .agg(
            count("*").alias("tickets"),
            *(
                estimates[index].alias(f"ticket_p{p}")
                for index, p in enumerate(percentiles)
            ),
        )
    )

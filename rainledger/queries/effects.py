"""Weather effects on sales and delivery, adjusted for day counts and confounding variables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, weekday, when

from rainledger.functions.climate import RAINY_MM
from rainledger.functions.numbers import quotient
from rainledger.models import demand, late_odds, order_forecast, revenue_forecast
from rainledger.operators.weather import aggregate_city_days
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact
from rainledger.sources.caches import label_weather_days
from rainledger.sources.tables import ParquetTables


def _load_city_days(
    spark: SparkSession, data_dir: str, *order_columns: str
) -> DataFrame:
    daily_weather = label_weather_days(ParquetTables(spark, data_dir)["daily_weather"])
    orders = read_fact(
        spark, data_dir, "customer_city", "purchase_date", *order_columns
    )
    return aggregate_city_days(daily_weather, orders)


def _load_regional_revenue(
    spark: SparkSession, data_dir: str, *bounds: date | None
) -> DataFrame:
    fact = read_fact(spark, data_dir, "region", "purchase_date", "order_revenue")
    return revenue_forecast.daily_revenue(fact, "region", *bounds)


def rain_effect_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily sales on rainy and dry days per city, including days with no orders.

    Days with unknown rainfall are excluded, along with their orders.
    """
    conditions = {"rainy": col("rain_mm") >= RAINY_MM, "dry": col("rain_mm") < RAINY_MM}
    day_counts = {label: count_if(cond) for label, cond in conditions.items()}
    daily_rates = {
        f"{metric}_per_{label}_day": quotient(
            F.sum(when(cond, col(metric))), day_counts[label]
        )
        for metric in ("orders", "revenue")
        for label, cond in conditions.items()
    }
    rainy_rate = daily_rates["revenue_per_rainy_day"]
    dry_rate = daily_rates["revenue_per_dry_day"]
    return (
        _load_city_days(spark, data_dir, "order_revenue")
        .groupBy("customer_city")
        .agg(
            *(count.alias(f"{label}_days") for label, count in day_counts.items()),
            *(rate.alias(name) for name, rate in daily_rates.items()),
            quotient(100 * (rainy_rate - dry_rate), dry_rate).alias("daily_lift_pct"),
        )
    )


RAIN_EFFECT_PER_CITY_DAY_SQL = f"""WITH {sql.FACT}, days AS (
    SELECT w.customer_city, weather_date, w.rain_mm >= 1 AS rainy, count(order_id) AS orders,
        coalesce(sum(order_revenue), 0) AS revenue
    FROM weather w
    LEFT JOIN fact f ON f.customer_city = w.customer_city AND purchase_date = weather_date
    GROUP BY ALL
)
SELECT customer_city, count(*) FILTER (rainy) AS rainy_days,
    count(*) FILTER (NOT rainy) AS dry_days,
    avg(orders) FILTER (rainy) AS orders_per_rainy_day,
    avg(orders) FILTER (NOT rainy) AS orders_per_dry_day,
    avg(revenue) FILTER (rainy) AS revenue_per_rainy_day,
    avg(revenue) FILTER (NOT rainy) AS revenue_per_dry_day,
    100 * (revenue_per_rainy_day - revenue_per_dry_day) / nullif(revenue_per_dry_day, 0)
        AS daily_lift_pct
FROM days GROUP BY customer_city"""


def weather_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily order multipliers by weather type, controlling for city size and month."""
    return demand.demand_factors(_load_city_days(spark, data_dir))


def late_delivery_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of purchase-day rain and temperature on the odds of late delivery."""
    return late_odds.late_delivery_odds(
        read_fact(spark, data_dir, *late_odds.INPUT_COLUMNS)
    )


def sales_forecast_by_weather(
    spark: SparkSession,
    data_dir: str,
    first_day: date = order_forecast.FIRST_FORECAST_DAY,
) -> DataFrame:
    """Forecast daily orders per city from ``first_day`` on, using calendar and weather features."""
    return order_forecast.forecast_orders(_load_city_days(spark, data_dir), first_day)


def seasonal_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = revenue_forecast.HORIZON_DAYS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Forecast daily revenue per region with seasonal ARIMA and join its weekly seasonality."""
    daily_revenue = _load_regional_revenue(spark, data_dir, first_day, last_day)
    return (
        revenue_forecast.forecast_revenue(daily_revenue, horizon=horizon)
        .withColumn("weekday", weekday("forecast_date"))
        .join(
            revenue_forecast.weekly_seasonality(daily_revenue),
            ["region", "weekday"],
            "left",
        )
        .drop("weekday")
    )


def arima_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    horizon: int = revenue_forecast.HORIZON_DAYS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backtest the revenue forecast on each region's most recent days."""
    daily_revenue = _load_regional_revenue(spark, data_dir, first_day, last_day)
    return revenue_forecast.backtest_forecast(daily_revenue, horizon=horizon)

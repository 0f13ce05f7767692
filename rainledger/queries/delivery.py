"""Late delivery and customer satisfaction queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regr_count, to_date

from rainledger.functions.numbers import correlation, percent, quotient
from rainledger.operators.fact import build_fact
from rainledger.operators.weather import attach_recent_rain
from rainledger.queries.common import read_fact, build_report
from rainledger.queries.common_sql import FACT
from rainledger.sources.caches import label_weather_days
from rainledger.sources.tables import ParquetTables

_LATENESS_SQL = """count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
    100 * avg(is_late::INT) AS late_orders_pct, avg(delivery_delay_days) AS avg_delay"""


def lateness_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late delivery measures by weather category on the purchase date."""
    measures = ["total_orders", "late_orders", "late_orders_pct", "avg_delay"]
    return build_report(spark, data_dir, measures, by=["weather_category"])


LATENESS_BY_WEATHER_SQL = f"""WITH {FACT}
SELECT weather_category, {_LATENESS_SQL} FROM fact GROUP BY ALL"""


def lateness_by_rain_before_deadline(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute late delivery measures by the number of rainy days at the destination.

    The lookback window covers ``days`` days before the estimated delivery date, when the parcel
    is in transit. The purchase date may be weeks earlier.
    """
    tables = ParquetTables(spark, data_dir)
    deadline_col = "order_estimated_delivery_date"
    orders = build_fact(
        tables, ["customer_city", deadline_col, "delivery_delay_days", "is_late"]
    )
    # Pre-aggregate to one row per city and deadline to avoid join key skew.
    deadline_totals = orders.groupBy(
        "customer_city", to_date(deadline_col).alias("deadline")
    ).agg(
        count("*").alias("orders"),
        count_if("is_late").alias("late"),
        F.sum("delivery_delay_days").alias("delay"),
        count("delivery_delay_days").alias("timed"),
    )
    return (
        attach_recent_rain(
            deadline_totals,
            label_weather_days(tables["daily_weather"]),
            "deadline",
            days,
        )
        .groupBy("rainy_days")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("late").alias("late_orders"),
            percent(F.sum("late"), F.sum("orders")).alias("late_orders_pct"),
            quotient(F.sum("delay"), F.sum("timed")).alias("avg_delay"),
        )
    )


LATENESS_BY_RAIN_BEFORE_DEADLINE_SQL = f"""WITH {FACT}, waits AS (
    SELECT order_id, is_late, delivery_delay_days,
        if(count(rain_mm) = 7, count(*) FILTER (rain_mm >= 1), NULL) AS rainy_days
    FROM delivered d JOIN shop_orders USING (order_id)
    LEFT JOIN weather w ON w.customer_city = d.customer_city
        AND order_estimated_delivery_date::DATE - weather_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT rainy_days, {_LATENESS_SQL} FROM waits GROUP BY ALL"""


def delivery_measures_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delay (all and rainy-day purchases) and late order rate per state and month."""
    measures = ["total_orders", "avg_delay", "rainy_avg_delay", "late_orders_pct"]
    report = build_report(
        spark, data_dir, measures, by=["customer_state", "purchase_year_month"]
    )
    return report.withColumnRenamed("purchase_year_month", "year_month")


DELIVERY_MEASURES_BY_STATE_SQL = f"""WITH {FACT}
SELECT customer_state, year_month, count(*) AS total_orders, avg(delivery_delay_days) AS avg_delay,
    avg(delivery_delay_days) FILTER (is_rainy) AS rainy_avg_delay,
    100 * avg(is_late::INT) AS late_orders_pct
FROM fact GROUP BY ALL"""


def satisfaction_by_rain_and_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean review and satisfaction scores by ``is_rainy`` and ``is_late``."""
    measures = ["total_orders", "avg_review", "satisfaction_score"]
    return build_report(spark, data_dir, measures, by=["is_rainy", "is_late"])


SATISFACTION_BY_RAIN_AND_LATENESS_SQL = f"""WITH {FACT}
SELECT is_rainy, is_late, count(*) AS total_orders, avg(review_score) AS avg_review,
    avg(review_score) FILTER (review_score > 0) AS satisfaction_score
FROM fact GROUP BY ALL"""


def rain_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of purchase-day rainfall with delay and lateness per region."""
    rain = col("rain_mm")
    delay = col("delivery_delay_days")
    return (
        read_fact(spark, data_dir, "region", "rain_mm", "delivery_delay_days")
        .groupBy("region")
        .agg(
            regr_count(rain, delay).alias("pairs"),
            correlation(rain, delay).alias("rain_delay_corr"),
            correlation(rain, (delay > 0).cast("int")).alias("rain_late_corr"),
        )
    )


RAIN_DELAY_CORRELATION_SQL = f"""WITH {FACT}
SELECT region, count(rain_mm + delivery_delay_days) AS pairs,
    nullif(corr(rain_mm, delivery_delay_days), 'NaN') AS rain_delay_corr,
    nullif(corr(rain_mm, (delivery_delay_days > 0)::INT), 'NaN') AS rain_late_corr
FROM fact GROUP BY ALL"""

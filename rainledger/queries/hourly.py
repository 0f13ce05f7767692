"""Queries for hourly weather at purchase time."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import observations
from rainledger.operators.fact import build_fact
from rainledger.operators.features import with_features
from rainledger.queries import common_sql as sql
from rainledger.sources.responses import (
    POINT_READINGS,
    parse_current_observations,
    parse_history_observations,
)
from rainledger.sources.scratch import materialize
from rainledger.sources.tables import ParquetTables

_PLACE_AND_MOMENT = ("customer_city", "order_purchase_timestamp")


def hourly_weather_requests(
    spark: SparkSession, data_dir: str, zone: str = observations.MARKET_TIMEZONE
) -> DataFrame:
    """Build a one-hour history request, in Unix time, for each city and purchase timestamp."""
    orders = build_fact(
        ParquetTables(spark, data_dir), [*_PLACE_AND_MOMENT, "lat", "lon"]
    )
    return observations.build_history_requests(orders, zone)


# DST shifts the clock by one hour, so the timestamp an hour earlier has the pre-transition offset.
HOURLY_WEATHER_REQUESTS_SQL = f"""WITH {sql.DELIVERED}, {sql.COORDINATES}
SELECT DISTINCT customer_city, purchased_at AS requested_for, lat, lon,
    floor(least(
        epoch(timezone('America/Sao_Paulo', purchased_at)),
        epoch(timezone('America/Sao_Paulo', purchased_at - INTERVAL 1 HOUR)) + 3600))::BIGINT
        AS start_epoch,
    start_epoch + 3600 AS end_epoch
FROM delivered JOIN coordinates USING (customer_city)
WHERE purchased_at IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"""


def weather_at_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered order to its city's first observation in the hour after purchase."""
    tables = ParquetTables(spark, data_dir)
    orders = materialize(build_fact(tables, ["order_id", *_PLACE_AND_MOMENT]))
    history = parse_history_observations(tables["weather_responses"])
    return observations.attach_hourly_weather(orders, history).select(
        "order_id", "response_id", "requested_for", *POINT_READINGS
    )


_HOURLY = f"""{sql.DELIVERED}, {sql.OBSERVATIONS}, hourly AS (
    SELECT order_id, d.customer_city, response_id
    FROM delivered d LEFT JOIN observations o
        ON endpoint = 'history' AND o.customer_city = d.customer_city
        AND requested_for BETWEEN purchased_at AND purchased_at + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY requested_for, response_id) = 1
)"""
_READINGS = "temp_c, humidity, rain_mm, wind_kmh, weather_main, weather_desc"

WEATHER_AT_PURCHASE_TIME_SQL = f"""WITH {_HOURLY}
SELECT order_id, response_id, requested_for, {_READINGS}
FROM hourly LEFT JOIN observations USING (response_id)"""


def weather_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order's hourly weather and humidity-based heat index.

    Falls back to current conditions when there is no hourly observation.
    """
    tables = ParquetTables(spark, data_dir)
    orders = materialize(build_fact(tables, ["order_id", *_PLACE_AND_MOMENT]))
    responses = tables["weather_responses"]
    return observations.attach_best_weather(
        orders,
        parse_history_observations(responses),
        parse_current_observations(responses),
    ).select("order_id", "source", "response_id", *POINT_READINGS, "heat_index")


WEATHER_WITH_FALLBACK_SQL = f"""WITH {_HOURLY}, latest AS (
    SELECT customer_city, arg_max(response_id, (fetched_at, response_id)) AS response_id
    FROM observations WHERE endpoint = 'current' GROUP BY ALL
)
SELECT order_id, source, o.response_id, {_READINGS},
    {sql.heat_index("temp_c", "humidity")} AS heat_index
FROM hourly LEFT JOIN latest USING (customer_city)
LEFT JOIN observations o ON o.response_id = coalesce(hourly.response_id, latest.response_id)"""


def fact_heat_index_with_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivered order's heat index, using observed daily humidity when available."""
    tables = ParquetTables(spark, data_dir)
    orders = build_fact(
        tables, ["order_id", "customer_city", "purchase_date", "temp_mean_c"]
    )
    history = parse_history_observations(tables["weather_responses"])
    orders_with_humidity = observations.attach_daily_humidity(
        materialize(orders), history
    )
    return with_features(orders_with_humidity, ["heat_index"]).select(
        "order_id", "temp_mean_c", "humidity", "heat_index"
    )


FACT_HEAT_INDEX_WITH_HUMIDITY_SQL = f"""WITH {sql.FACT}, {sql.OBSERVATIONS}, moments AS (
    SELECT customer_city, requested_for, arg_min(humidity, response_id) AS observed
    FROM observations WHERE endpoint = 'history' AND humidity IS NOT NULL GROUP BY ALL
), days AS (
    SELECT customer_city, requested_for::DATE AS purchase_date, avg(observed) AS humidity
    FROM moments GROUP BY ALL
)
SELECT order_id, temp_mean_c, humidity, {sql.heat_index("temp_mean_c", "humidity")} AS heat_index
FROM fact LEFT JOIN days USING (customer_city, purchase_date)"""

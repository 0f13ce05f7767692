"""Build daily weather requests, extract the series from responses and join them to sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from rainledger.functions.climate import is_rainy
from rainledger.functions.numbers import sum_money, zero_if_null
from rainledger.operators.orders import with_date_bounds
from rainledger.sources.caches import clean_coordinates, label_weather_days
from rainledger.sources.responses import filter_calls_with_days, explode_days


def get_city_locations(orders: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return each city in ``orders`` that has a latitude, with its coordinates and lowest state code."""
    cities = (
        orders.select("customer_city", "customer_state")
        .distinct()
        .groupBy("customer_city")
        .agg(F.min("customer_state").alias("customer_state"))
    )
    return cities.join(
        clean_coordinates(coordinates).where("lat is not null"), "customer_city"
    )


def build_weather_requests(
    locations: DataFrame, bounds: DataFrame, stored_weather: DataFrame
) -> DataFrame:
    """Build one request covering the full purchase period for each location with no stored weather."""
    stored_cities = stored_weather.select("customer_city").distinct()
    return with_date_bounds(
        locations.join(stored_cities, "customer_city", "left_anti"), bounds
    )


def get_first_series_per_city(daily_calls: DataFrame) -> DataFrame:
    """Return each city's response body with the lowest ``response_id`` that has at least one day.

    Responses are deduplicated as raw text, so retries and duplicates are never exploded.
    """
    return (
        filter_calls_with_days(daily_calls)
        .groupBy("customer_city")
        .agg(
            F.min("response_id").alias("response_id"),
            min_by("response_body", "response_id").alias("response_body"),
        )
    )


def explode_weather_series(series: DataFrame) -> DataFrame:
    """Explode one series per city into labelled days, keeping the first occurrence of each date."""
    dedup_window = Window.partitionBy("customer_city", "weather_date").orderBy(
        "position"
    )
    days = explode_days(series).withColumn("repeat", row_number().over(dedup_window))
    return label_weather_days(days.where("repeat = 1").drop("repeat", "position"))


def get_backfill_days(
    daily_calls: DataFrame, requests: DataFrame, stored_weather: DataFrame
) -> DataFrame:
    """Return labelled rows for requested days not yet stored, using the first response for each day."""
    keys = ["customer_city", "weather_date"]
    days = explode_days(daily_calls)
    payload = struct(*days.drop(*keys, "position").columns)
    deduplicated = days.groupBy(*keys).agg(
        min_by(payload, struct("response_id", "position")).alias("answer")
    )
    in_range = "weather_date between start_date and end_date"
    requested_days = deduplicated.join(requests, "customer_city").where(in_range)
    return label_weather_days(
        requested_days.join(stored_weather, keys, "left_anti").select(*keys, "answer.*")
    )


def aggregate_city_days(labelled_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the ``orders`` count to every weather day, plus ``revenue`` if ``order_revenue`` is present.

    Days without orders get zeros. Orders are pre-aggregated, so the join is one-to-one.
    """
    aggregations = {"orders": count("*")}
    if "order_revenue" in orders.columns:
        aggregations["revenue"] = sum_money(col("order_revenue"))
    sales = orders.groupBy(
        "customer_city", col("purchase_date").alias("weather_date")
    ).agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return labelled_days.join(
        sales, ["customer_city", "weather_date"], "left"
    ).withColumns({name: zero_if_null(col(name)) for name in aggregations})


def attach_recent_rain(
    df: DataFrame, labelled_days: DataFrame, date_column: str, lookback_days: int
) -> DataFrame:
    """Add ``rainy_days``, the city's rainy day count over the ``lookback_days`` before the date.

    The count is null unless rainfall is known for all of those days. It is computed once per
    series with a sliding window, which avoids a range join.
    """
    city_window = Window.partitionBy("customer_city").orderBy(unix_date("weather_date"))
    lookback_window = city_window.rangeBetween(1 - lookback_days, 0)
    rainy_days = count_if(is_rainy(col("rain_mm"))).over(lookback_window)
    recent_rain = labelled_days.select(
        "customer_city",
        date_add("weather_date", 1).alias(date_column),
        when(count("rain_mm").over(lookback_window) == lookback_days, rainy_days).alias(
            "rainy_days"
        ),
    )
    return df.join(recent_rain, ["customer_city", date_column], "left")

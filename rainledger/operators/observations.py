"""Attach the weather at purchase time, using hourly history and current conditions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, max_by, min_by, struct, to_date, when

from rainledger.functions.climate import heat_index
from rainledger.functions.dates import SECONDS_PER_HOUR, epoch_seconds
from rainledger.operators.asof import first_event_within
from rainledger.operators.joins import HotKeyEstimator, HotKeyFinder, lookup_join
from rainledger.sources.responses import POINT_READINGS
from rainledger.sources.scratch import materialize

MARKET_TIMEZONE = "America/Sao_Paulo"

_PURCHASE_TIMESTAMP = "order_purchase_timestamp"
_OBSERVATION_COLUMNS = ("source", "response_id", *POINT_READINGS)


def build_history_requests(
    geocoded_orders: DataFrame, timezone: str = MARKET_TIMEZONE
) -> DataFrame:
    """Build one request per distinct location and purchase time, covering the next hour in Unix time."""
    start_epoch = epoch_seconds(col("requested_for"), timezone)
    return (
        geocoded_orders.select(
            "customer_city",
            col(_PURCHASE_TIMESTAMP).alias("requested_for"),
            "lat",
            "lon",
        )
        .dropna()
        .distinct()
        .withColumns(
            {"start_epoch": start_epoch, "end_epoch": start_epoch + SECONDS_PER_HOUR}
        )
    )


def attach_hourly_weather(
    orders: DataFrame, history: DataFrame, hot_key_finder: HotKeyFinder | None = None
) -> DataFrame:
    """Add the city's first observation in the hour after the purchase, or nulls if there is none.

    ``orders`` is read more than once, so pass a materialized table to avoid recomputing it.
    """
    matches = first_event_within(
        orders,
        history.select(
            "customer_city", "requested_for", "response_id", *POINT_READINGS, "source"
        ),
        keys=["customer_city"],
        moment_time=_PURCHASE_TIMESTAMP,
        event_time="requested_for",
        seconds=SECONDS_PER_HOUR,
    )
    return lookup_join(
        orders,
        matches,
        ["customer_city", _PURCHASE_TIMESTAMP],
        ["order_id"],
        hot=hot_key_finder,
    )


def get_latest_conditions(current_conditions: DataFrame) -> DataFrame:
    """Return the latest fetched observation per city as ``current``; ties go to the highest ``response_id``."""
    return current_conditions.groupBy("customer_city").agg(
        max_by(
            struct(*_OBSERVATION_COLUMNS), struct("fetched_at", "response_id")
        ).alias("current")
    )


def attach_best_weather(
    orders: DataFrame, history: DataFrame, current_conditions: DataFrame
) -> DataFrame:
    """Add the hourly observation, falling back to the city's current conditions, and the heat index.

    All fields come from the same observation; nulls are never filled from the other source.
    """
    estimator = HotKeyEstimator(
        orders, ["customer_city", _PURCHASE_TIMESTAMP], ["customer_city"]
    )
    joined = lookup_join(
        attach_hourly_weather(orders, history, estimator),
        materialize(get_latest_conditions(current_conditions)),
        ["customer_city"],
        ["order_id"],
        hot=estimator,
    )
    observation = when(col("source").isNull(), col("current")).otherwise(
        struct(*_OBSERVATION_COLUMNS)
    )
    return (
        joined.select(*orders.columns, observation.alias("chosen"))
        .select(*orders.columns, "chosen.*")
        .withColumn("heat_index", heat_index(col("temp_c"), col("humidity")))
    )


def attach_daily_humidity(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add the mean ``humidity`` observed in the city on the purchase day, or null.

    Observations are deduplicated by city and timestamp, keeping the lowest ``response_id``.
    """
    daily_humidity = (
        history.dropna(subset=["humidity", "requested_for"])
        .groupBy("customer_city", "requested_for")
        .agg(min_by("humidity", "response_id").alias("humidity"))
        .groupBy("customer_city", to_date("requested_for").alias("purchase_date"))
        .agg(avg("humidity").alias("humidity"))
    )
    return lookup_join(
        orders, daily_humidity, ["customer_city", "purchase_date"], ["order_id"]
    )

"""Select delivered orders and join them to customers, coordinates and weather."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rainledger.operators.joins import (
    HotKeyEstimator,
    SaltCounts,
    HotKeyFinder,
    estimate_hot_key_pairs,
    key_hash,
    lookup_join,
)
from rainledger.sources.caches import clean_coordinates
from rainledger.sources.schemas import DAILY_READINGS

DELIVERED = "delivered"
CUSTOMER = ("customer_id",)
CITY = ("customer_city",)
DAY = ("purchase_date",)
CITY_DAY = CITY + DAY
WEATHER_COLUMNS = (*DAILY_READINGS, "weather_desc", "weather_category")


def filter_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose status is exactly 'delivered', with or without a delivery timestamp."""
    return orders.where(col("order_status") == DELIVERED)


def attach_customers(
    orders: DataFrame, customers: DataFrame, hot: HotKeyFinder | None = None
) -> DataFrame:
    """Add the customer's columns, null for an unknown customer."""
    return lookup_join(orders, customers, CUSTOMER, ["order_id"], hot=hot)


def attach_coordinates(
    df: DataFrame,
    coordinates: DataFrame,
    id_column: str = "order_id",
    hot: HotKeyFinder | None = None,
) -> DataFrame:
    """Add ``lat`` and ``lon`` by exact city name; same-named cities in different states share them."""
    return lookup_join(df, clean_coordinates(coordinates), CITY, [id_column], hot=hot)


def attach_weather(
    orders: DataFrame, labelled_days: DataFrame, hot: HotKeyFinder | None = None
) -> DataFrame:
    """Add the city's weather on ``purchase_date``; all weather columns are null if there is no match."""
    weather_days = labelled_days.select(
        "customer_city", col("weather_date").alias("purchase_date"), *WEATHER_COLUMNS
    )
    return lookup_join(orders, weather_days, CITY_DAY, ["order_id"], hot=hot)


def estimate_hot_city_days(
    order_estimator: HotKeyEstimator, customer_estimator: HotKeyEstimator
) -> SaltCounts:
    """Estimate hot (city, day) keys from the two tables' estimators, without joining the tables.

    Each day's orders are assumed to follow the distribution of customers across cities. Only if
    a single customer makes a day hot are the hot customers' cities looked up and their order
    shares added to those cities.
    """
    day_counts = order_estimator.rows(DAY)
    city_shares = Counter(customer_estimator.shares(CITY))
    customer_shares = order_estimator.shares(CUSTOMER)
    if estimate_hot_key_pairs(day_counts, customer_shares):
        customer_cities = customer_estimator.table.select(
            key_hash(CUSTOMER).alias("buyer"), key_hash(CITY)
        )
        for customer, city in customer_cities.where(
            col("buyer").isin(*customer_shares)
        ).take(len(customer_shares)):
            city_shares[city] += customer_shares[customer]
    return estimate_hot_key_pairs(day_counts, city_shares)


def attach_rollups(orders: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Left join per-order roll-ups to the orders. The joins share one shuffle of the orders."""
    for rollup in rollups:
        orders = orders.join(rollup, "order_id", "left")
    return orders


def purchase_date_bounds(orders: DataFrame) -> DataFrame:
    """Return one row with the first and last purchase dates as ``start_date`` and ``end_date``."""
    return orders.agg(
        F.min("purchase_date").alias("start_date"),
        F.max("purchase_date").alias("end_date"),
    )


def with_date_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add the dates from :func:`purchase_date_bounds` to every row of ``df``."""
    bounds_subquery = bounds.select(struct("start_date", "end_date")).scalar()
    return df.withColumn("bounds", bounds_subquery).select(*df.columns, "bounds.*")

"""Diagnose gaps in weather coverage and build backfill requests and spelling suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from rainledger.functions.labels import first_match
from rainledger.functions.numbers import nan_to_null, zero_if_null
from rainledger.functions.places import normalize_city_name
from rainledger.operators.orders import with_date_bounds
from rainledger.sources.caches import clean_coordinates


def compute_city_coverage(weather: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the stored date range and uncovered order counts for each city with weather or orders.

    Orders are pre-aggregated by day, so the join is one-to-one regardless of city size.
    """
    weather_days = weather.select(
        "customer_city",
        col("weather_date").alias("purchase_date"),
        "weather_date",
        nan_to_null(col("temp_mean_c")).isNull().alias("lacks_temperature"),
    )
    order_counts = orders.groupBy("customer_city", "purchase_date").count()
    has_purchase_date = col("purchase_date").isNotNull()
    is_uncovered = has_purchase_date & col("weather_date").isNull()
    count_conditions = {
        "orders": has_purchase_date,
        "uncovered_orders": is_uncovered,
        "undated_orders": ~has_purchase_date,
        "orders_without_temperature": col("lacks_temperature"),
    }
    return (
        weather_days.join(order_counts, ["customer_city", "purchase_date"], "full")
        .groupBy("customer_city")
        .agg(
            F.min("weather_date").alias("first_day"),
            F.max("weather_date").alias("last_day"),
            count("weather_date").alias("stored_days"),
            count_if("lacks_temperature").alias("days_without_temperature"),
            *(
                zero_if_null(F.sum(when(condition, col("count")))).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(when(is_uncovered, col("purchase_date"))).alias(
                "first_uncovered_day"
            ),
            F.max(when(is_uncovered, col("purchase_date"))).alias("last_uncovered_day"),
        )
    )


def find_store_gaps(coverage: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return coverage for stored cities; a series is stale if the global purchase range extends beyond it."""
    return with_date_bounds(coverage.where("stored_days > 0"), bounds).select(
        "customer_city",
        "first_day",
        "last_day",
        "stored_days",
        "days_without_temperature",
        "orders",
        "uncovered_orders",
        expr("(end_date > last_day or start_date < first_day) is true").alias(
            "is_stale"
        ),
    )


def build_backfill_requests(coverage: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Build one request per stored, geocoded city, spanning its purchase dates with missing weather."""
    return (
        coverage.where("stored_days > 0 and uncovered_orders > 0")
        .join(clean_coordinates(coordinates).dropna(), "customer_city")
        .select(
            "customer_city",
            "lat",
            "lon",
            col("first_uncovered_day").alias("start_date"),
            col("last_uncovered_day").alias("end_date"),
            "uncovered_orders",
        )
    )


def summarize_missing_reasons(coverage: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Count orders without a mean temperature, and their cities, by the first enrichment step that failed."""
    geocodes = clean_coordinates(coordinates).withColumn(
        "is_found", col("lat").isNotNull()
    )
    uncovered_reason = first_match(
        {
            "no city": col("customer_city").isNull(),
            "day not in series": col("stored_days") > 0,
            "city not looked up": col("is_found").isNull(),
            "city not found": ~col("is_found"),
        },
        "series not fetched",
    )
    orders_by_reason = create_map(
        *(lit("no purchase time"), "undated_orders"),
        *(uncovered_reason, "uncovered_orders"),
        *(lit("no temperature reading"), "orders_without_temperature"),
    )
    return (
        coverage.join(geocodes, "customer_city", "left")
        .select("customer_city", explode(orders_by_reason).alias("reason", "orders"))
        .where("orders > 0")
        .groupBy("reason")
        .agg(F.sum("orders").alias("orders"), count("customer_city").alias("cities"))
    )


def find_spelling_variants(orders: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Find city names without coordinates that differ from a geocoded name only in case, accents or spaces.

    If several geocoded names match, only the lowest is suggested, which avoids join fan-out.
    """
    normalized_name = normalize_city_name(col("customer_city")).alias("spelling")
    geocoded = clean_coordinates(coordinates).where("lat is not null")
    canonical_names = geocoded.groupBy(normalized_name).agg(
        F.min("customer_city").alias("geocoded_city")
    )
    return (
        orders.groupBy("customer_city")
        .agg(count("*").alias("orders"))
        .join(geocoded, "customer_city", "left_anti")
        .select("*", normalized_name)
        .join(canonical_names, "spelling")
        .select("customer_city", "geocoded_city", "orders")
    )

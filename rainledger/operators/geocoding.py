"""Build geocoding requests and extract coordinates from the responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from rainledger.functions.places import geocode_query
from rainledger.sources.responses import parse_geocode_responses


def distinct_cities(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null city names, without normalizing them."""
    return orders.select("customer_city").dropna().distinct()


def get_cities_by_first_order(
    orders: DataFrame, max_cities: int | None = None
) -> DataFrame:
    """Return each city with its lowest order id, limited to the first ``max_cities`` by that id if set."""
    cities = (
        orders.where("customer_city is not null")
        .groupBy("customer_city")
        .agg(F.min("order_id").alias("first_order_id"))
    )
    return cities.orderBy("first_order_id").limit(max_cities) if max_cities else cities


def select_cities_to_enrich(
    orders: DataFrame, max_cities: int | None = None
) -> DataFrame:
    """Return all cities in ``orders``, or only the first ``max_cities`` for a trial run."""
    if max_cities:
        return get_cities_by_first_order(orders, max_cities).select("customer_city")
    return distinct_cities(orders)


def build_geocode_requests(cities: DataFrame, cached: DataFrame) -> DataFrame:
    """Return uncached cities with their geocoding query. Cached failed lookups are not retried."""
    return cities.join(cached, "customer_city", "left_anti").select(
        "customer_city", geocode_query(col("customer_city")).alias("geocode_query")
    )


def get_first_geocode_per_city(responses: DataFrame) -> DataFrame:
    """Return the result with the lowest ``response_id`` per city, even if that lookup failed."""
    return (
        parse_geocode_responses(responses)
        .groupBy("customer_city")
        .agg(
            min_by("lat", "response_id").alias("lat"),
            min_by("lon", "response_id").alias("lon"),
            F.min("response_id").alias("response_id"),
        )
    )

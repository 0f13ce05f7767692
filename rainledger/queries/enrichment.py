"""Geocoding and daily weather queries: pending requests, cache refreshes and order enrichment.

Queries that refresh a cache seed it from the ``city_coordinates`` or ``daily_weather`` table, if
present, and write it to ``cache_path``, which defaults to a new directory under the shared
checkpoint directory. Reruns against the same path are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rainledger.operators import geocoding, weather, weather_gaps
from rainledger.operators.nearest_weather import MAX_DISTANCE_KM, attach_nearest_weather
from rainledger.operators.ordering import with_global_row_number
from rainledger.operators.orders import (
    WEATHER_COLUMNS,
    attach_coordinates,
    attach_weather,
    purchase_date_bounds,
)
from rainledger.plans import enrich
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact
from rainledger.sources.caches import (
    coordinate_cache,
    import_coordinates,
    label_weather_days,
    weather_store,
)
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.scratch import materialize, scratch_path
from rainledger.sources.tables import ParquetTables

TRIAL_CITIES = 50


def pending_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uncached city with its geocoding query string."""
    cities = geocoding.distinct_cities(read_fact(spark, data_dir, "customer_city"))
    cached = ParquetTables(spark, data_dir).or_empty("city_coordinates")
    return geocoding.build_geocode_requests(cities, cached)


PENDING_GEOCODES_SQL = rf"""WITH {sql.DELIVERED}
SELECT DISTINCT customer_city,
    array_to_string(list_transform(
        regexp_extract_all(customer_city, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|(?s:.)'),
        lambda run: upper(run[1]) || lower(run[2:])), '') || ',BR' AS geocode_query
FROM delivered ANTI JOIN city_coordinates USING (customer_city) WHERE customer_city IS NOT NULL"""


def pending_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one daily weather request for each geocoded city with no stored series."""
    tables = ParquetTables(spark, data_dir)
    order_locations = read_fact(spark, data_dir, "customer_city", "customer_state")
    return weather.build_weather_requests(
        weather.get_city_locations(
            order_locations, tables.or_empty("city_coordinates")
        ),
        purchase_date_bounds(read_fact(spark, data_dir, "purchase_date")),
        tables.or_empty("daily_weather"),
    )


PENDING_WEATHER_SQL = f"""WITH {sql.DELIVERED}, {sql.COORDINATES}
SELECT customer_city, min(customer_state) AS customer_state, lat, lon,
    (SELECT min(purchase_date) FROM delivered) AS start_date,
    (SELECT max(purchase_date) FROM delivered) AS end_date
FROM delivered JOIN coordinates USING (customer_city) ANTI JOIN daily_weather USING (customer_city)
WHERE lat IS NOT NULL GROUP BY customer_city, lat, lon"""


def capped_city_list(
    spark: SparkSession, data_dir: str, max_cities: int | None = TRIAL_CITIES
) -> DataFrame:
    """Return the ranked cities for a trial run; cached cities count toward ``max_cities``."""
    orders = read_fact(spark, data_dir, "order_id", "customer_city")
    cities = with_global_row_number(
        geocoding.get_cities_by_first_order(orders, max_cities), "first_order_id"
    )
    cached = ParquetTables(spark, data_dir).or_empty("city_coordinates")
    return (
        cities.join(cached.withColumn("is_cached", lit(True)), "customer_city", "left")
        .select("customer_city", "position", "first_order_id", "is_cached")
        .fillna({"is_cached": False})
    )


CAPPED_CITY_LIST_SQL = f"""WITH {sql.DELIVERED}
SELECT customer_city, row_number() OVER (ORDER BY min(order_id)) AS position,
    min(order_id) AS first_order_id,
    customer_city IN (SELECT customer_city FROM city_coordinates) AS is_cached
FROM delivered WHERE customer_city IS NOT NULL GROUP BY customer_city QUALIFY position <= 50"""


def classify_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description and category of each stored daily weather record."""
    labeled = label_weather_days(ParquetTables(spark, data_dir)["daily_weather"])
    return labeled.select(
        "customer_city", "weather_date", "weather_desc", "weather_category"
    )


CLASSIFY_WEATHER_DAYS_SQL = f"""WITH {sql.WEATHER}
SELECT customer_city, weather_date, weather_desc, weather_category FROM weather"""


def _refresh_coordinate_cache(
    orders: DataFrame, data_dir: str, cache_path: str | None
) -> KeyedTable:
    spark = orders.sparkSession
    tables = ParquetTables(spark, data_dir)
    cache = coordinate_cache(spark, cache_path or scratch_path(spark, "coordinates"))
    import_coordinates(cache, tables.or_empty("city_coordinates"))
    requests = enrich.get_pending_geocode_requests(orders, cache)
    enrich.store_geocodes(requests, tables.or_empty("geocode_responses"), cache)
    return cache


def _refresh_weather_store(
    orders: DataFrame, data_dir: str, cache_path: str | None
) -> KeyedTable:
    spark = orders.sparkSession
    tables = ParquetTables(spark, data_dir)
    path = cache_path or scratch_path(spark, "weather")
    store = weather_store(spark, path, inherited=tables.or_empty("daily_weather"))
    coordinates = tables.or_empty("city_coordinates")
    dates = read_fact(spark, data_dir, "purchase_date")
    requests = enrich.get_pending_weather_requests(
        orders, coordinates, store, dates=dates
    )
    enrich.store_weather_series(
        materialize(requests), tables.or_empty("weather_responses"), store
    )
    return store


def _read_with_is_new_flag(cache: KeyedTable) -> DataFrame:
    return (
        cache.read()
        .withColumn("is_new", col("response_id").isNotNull())
        .drop("response_id")
    )


def refresh_coordinates(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Merge landed geocodes into the cache and return it, never overwriting existing entries."""
    orders = read_fact(spark, data_dir, "customer_city")
    return _read_with_is_new_flag(
        _refresh_coordinate_cache(orders, data_dir, cache_path)
    )


_REFRESHED_COORDINATES = (
    f"{sql.DELIVERED}, {sql.COORDINATES}, {sql.REFRESHED_COORDINATES}"
)
REFRESH_COORDINATES_SQL = (
    f"WITH {_REFRESHED_COORDINATES} SELECT * FROM refreshed_coordinates"
)


def geocoded_orders(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Run the geocoding stage: refresh the cache and join coordinates to delivered orders."""
    orders = materialize(
        read_fact(spark, data_dir, "order_id", "customer_city", "customer_state")
    )
    cache = _refresh_coordinate_cache(orders, data_dir, cache_path)
    geocoded = attach_coordinates(orders, cache.read())
    return enrich.report_coverage(geocoded.select(*orders.columns, "lat", "lon"))


GEOCODED_ORDERS_SQL = f"""WITH {_REFRESHED_COORDINATES}
SELECT order_id, customer_city, customer_state, lat, lon
FROM delivered LEFT JOIN refreshed_coordinates USING (customer_city)"""


def refresh_weather_store(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Merge landed series into the weather store and return it, skipping cities already stored."""
    orders = read_fact(spark, data_dir, "customer_city", "customer_state")
    return _read_with_is_new_flag(_refresh_weather_store(orders, data_dir, cache_path))


_REFRESHED_WEATHER = ", ".join(
    [
        sql.DELIVERED,
        sql.COORDINATES,
        sql.WEATHER,
        sql.build_refreshed_weather_sql("coordinates"),
    ]
)
REFRESH_WEATHER_STORE_SQL = f"WITH {_REFRESHED_WEATHER} SELECT * FROM refreshed_weather"


def weather_enriched_orders(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Run the weather stage: refresh the store and add purchase-day weather to delivered orders."""
    order_columns = ("order_id", "customer_city", "purchase_date")
    orders = materialize(read_fact(spark, data_dir, *order_columns, "customer_state"))
    store = _refresh_weather_store(orders, data_dir, cache_path)
    enriched = attach_weather(orders, store.read())
    return enrich.report_coverage(enriched.select(*order_columns, *WEATHER_COLUMNS))


WEATHER_ENRICHED_ORDERS_SQL = f"""WITH {_REFRESHED_WEATHER}
SELECT order_id, d.customer_city, purchase_date, temp_max_c, temp_min_c, temp_mean_c, rain_mm,
    wind_kmh, wmo_code, weather_desc, weather_category
FROM delivered d
LEFT JOIN refreshed_weather w ON w.customer_city = d.customer_city AND weather_date = purchase_date
"""


def backfill_weather_store(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Backfill missing days from landed responses and return the weather store.

    This is the only job that extends existing series.
    """
    tables = ParquetTables(spark, data_dir)
    path = cache_path or scratch_path(spark, "weather")
    store = weather_store(spark, path, inherited=tables.or_empty("daily_weather"))
    orders = read_fact(spark, data_dir, "customer_city", "purchase_date")
    coverage = weather_gaps.compute_city_coverage(store.read(), orders)
    requests = weather_gaps.build_backfill_requests(
        coverage, tables.or_empty("city_coordinates")
    )
    enrich.store_backfill(
        materialize(requests), tables.or_empty("weather_responses"), store
    )
    return store.read().drop("source")


BACKFILL_WEATHER_STORE_SQL = f"""WITH {sql.FACT}, {sql.DECODED_DAYS}, requests AS (
    SELECT customer_city, min(purchase_date) AS start_date, max(purchase_date) AS end_date
    FROM fact SEMI JOIN weather USING (customer_city)
    WHERE weather_category IS NULL AND lat + lon IS NOT NULL GROUP BY ALL
), added AS (
    SELECT * EXCLUDE (position, source, start_date, end_date)
    FROM decoded_days JOIN requests USING (customer_city)
    ANTI JOIN weather USING (customer_city, weather_date)
    WHERE weather_date BETWEEN start_date AND end_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_city, weather_date ORDER BY response_id, position)
)
SELECT *, NULL::BIGINT AS response_id FROM weather UNION ALL BY NAME {sql.label_days("added")}"""


def nearest_city_weather(
    spark: SparkSession, data_dir: str, max_distance_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Return each delivered order's weather, falling back to the nearest city when missing."""
    tables = ParquetTables(spark, data_dir)
    orders = materialize(
        read_fact(spark, data_dir, "order_id", "customer_city", "purchase_date")
    )
    daily_weather = label_weather_days(tables["daily_weather"])
    return attach_nearest_weather(
        orders, daily_weather, tables["city_coordinates"], max_distance_km
    ).select(
        "order_id",
        "weather_city",
        "distance_km",
        "temp_mean_c",
        "rain_mm",
        "weather_category",
    )


NEAREST_CITY_WEATHER_SQL = f"""WITH {sql.DELIVERED}, {sql.COORDINATES}, {sql.WEATHER}, places AS (
    SELECT * FROM coordinates WHERE abs(lat) <= 90 AND abs(lon) <= 180
), neighbours AS (
    SELECT a.customer_city, b.customer_city AS weather_city,
        2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat))
            * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
    FROM places a, places b WHERE distance_km <= 100
    UNION SELECT customer_city, customer_city, 0 FROM weather
), offers AS (
    SELECT n.*, weather_date AS purchase_date, temp_mean_c, rain_mm, weather_category
    FROM neighbours n JOIN weather w ON w.customer_city = weather_city WHERE temp_mean_c IS NOT NULL
)
SELECT order_id, weather_city, distance_km, temp_mean_c, rain_mm, weather_category
FROM delivered LEFT JOIN offers USING (customer_city, purchase_date)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY weather_city != customer_city, distance_km, weather_city)"""

"""Coordinate and weather caches that avoid repeat API calls, and their import/export formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from rainledger.functions.climate import weather_category, weather_description
from rainledger.functions.numbers import finite_or_null, nan_to_null
from rainledger.sources.folders import Folder
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.responses import DAILY_SOURCE
from rainledger.sources.schemas import CACHES, DAILY_READINGS, empty_table

# response_id identifies the response that a row came from; it is null for imported rows.
COORDINATE_CACHE_SCHEMA = {**CACHES["city_coordinates"], "response_id": "bigint"}
WEATHER_STORE_SCHEMA = {
    **CACHES["daily_weather"],
    "weather_desc": "string",
    "weather_category": "string",
    "source": "string",
    "response_id": "bigint",
}


def coordinate_cache(
    spark: SparkSession, path: str, inherited: DataFrame | None = None
) -> KeyedTable:
    """Open the JSON Lines cache of geocoding results. Unmatched cities have null coordinates.

    ``inherited`` is an existing coordinates table to use as a base without copying it.
    """
    base = None if inherited is None else _as_cached_coordinates(inherited)
    return KeyedTable(
        spark, path, COORDINATE_CACHE_SCHEMA, ["customer_city"], "json", base
    )


def weather_store(
    spark: SparkSession, path: str, inherited: DataFrame | None = None
) -> KeyedTable:
    """Open the Parquet weather store, which holds one full daily time series per city.

    ``inherited`` is an existing daily weather table to use as a base without copying it.
    """
    base = None if inherited is None else _as_stored_weather(inherited)
    return KeyedTable(
        spark, path, WEATHER_STORE_SCHEMA, ["customer_city"], "parquet", base
    )


def import_coordinates(cache: KeyedTable, coordinates: DataFrame) -> int:
    """Insert cities that are not yet cached and return the inserted row count."""
    new_coordinates = coordinates.join(cache.read(), "customer_city", "left_anti")
    return cache.insert(_as_cached_coordinates(new_coordinates))


def import_weather(store: KeyedTable, weather: DataFrame) -> int:
    """Insert daily weather for cities not yet in the store and return the inserted row count."""
    stored_cities = store.read().select("customer_city").distinct()
    new_weather = weather.join(stored_cities, "customer_city", "left_anti")
    return store.insert(_as_stored_weather(new_weather))


def clean_coordinates(coordinates: DataFrame) -> DataFrame:
    """Select city, latitude and longitude, replacing NaN with null."""
    coordinate_columns = [nan_to_null(col(name)).alias(name) for name in ("lat", "lon")]
    return coordinates.select("customer_city", *coordinate_columns)


def label_weather_days(weather: DataFrame) -> DataFrame:
    """Replace NaN readings with null, then add ``weather_desc`` and ``weather_category``."""
    metrics = [name for name, dtype in DAILY_READINGS.items() if dtype == "double"]
    return weather.withColumns(
        {name: nan_to_null(col(name)) for name in metrics}
    ).withColumns(
        {
            "weather_desc": weather_description(col("wmo_code")),
            "weather_category": weather_category(col("rain_mm"), col("temp_mean_c")),
        }
    )


def read_coordinate_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON object mapping cities to ``{lat, lon}`` or null.

    A missing path is treated as an empty cache. A corrupt file fails the read, because skipping
    it would silently drop its cities.
    """
    if not Folder(spark, path).exists():
        return empty_table(spark, {**CACHES["city_coordinates"], "found": "boolean"})
    entries = from_json(
        "value", "map<string, struct<lat: double, lon: double>>", {"mode": "FAILFAST"}
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(explode(entries).alias("customer_city", "place"))
        .selectExpr(
            "customer_city", "place.lat", "place.lon", "place is not null as found"
        )
    )


def write_coordinate_objects(
    coordinates: DataFrame, path: str, cities_per_file: int = 50_000
) -> None:
    """Write coordinates in the JSON format read by :func:`read_coordinate_objects`.

    Each object must fit in memory, so cities are hash-partitioned into as many files as needed.
    """
    num_files = coordinates.count() // cities_per_file + 1
    is_valid = (
        finite_or_null(col("lat")).isNotNull() & finite_or_null(col("lon")).isNotNull()
    )
    entry = struct("customer_city", when(is_valid, struct("lat", "lon")))
    json_objects = coordinates.groupBy(
        pmod(xxhash64("customer_city"), lit(num_files))
    ).agg(
        to_json(map_from_entries(collect_list(entry)), {"pretty": "true"}).alias(
            "value"
        )
    )
    json_objects.select("value").write.option("maxRecordsPerFile", 1).text(path)


def read_weather_files(spark: SparkSession, path: str) -> DataFrame:
    """Read daily weather from Parquet files whose date column is ``weather_date`` or ``date``.

    All files must have the same column types. A missing path is treated as an empty cache.
    """
    schema = CACHES["daily_weather"]
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    df = spark.read.parquet(path).withColumnRenamed("date", "weather_date")
    return df.select(
        *(col(name).try_cast(dtype).alias(name) for name, dtype in schema.items())
    )


def _as_cached_coordinates(coordinates: DataFrame) -> DataFrame:
    return clean_coordinates(coordinates).withColumn(
        "response_id", lit(None).cast("long")
    )


def _as_stored_weather(weather: DataFrame) -> DataFrame:
    lineage_columns = {
        "source": lit(DAILY_SOURCE),
        "response_id": lit(None).cast("long"),
    }
    return (
        label_weather_days(weather)
        .withColumns(lineage_columns)
        .select(*WEATHER_STORE_SCHEMA)
    )

"""End-to-end batch pipeline, from source CSV files to the published star schema."""

from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from rainledger.operators.fact import FACT_SCHEMA
from rainledger.operators.features import with_features
from rainledger.operators.joins import HotKeyEstimator, prefilter_lookup
from rainledger.operators.orders import (
    CITY,
    CITY_DAY,
    attach_coordinates,
    attach_weather,
)
from rainledger.operators.star import DEFAULT_CALENDAR, Calendar
from rainledger.plans import enrich
from rainledger.plans.export import export_star
from rainledger.plans.load import load_orders
from rainledger.plans.progress import ProgressCallback, log_progress
from rainledger.sources.caches import coordinate_cache, weather_store
from rainledger.sources.csv_sources import MISSING_MARKERS, CsvTables
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.scratch import materialize, scratch_folder
from rainledger.sources.tables import ParquetTables


def open_caches(spark: SparkSession, cache_dir: str) -> tuple[KeyedTable, KeyedTable]:
    """Return the coordinate cache and weather store in ``cache_dir``, which need not exist yet."""
    return (
        coordinate_cache(spark, f"{cache_dir}/coordinates"),
        weather_store(spark, f"{cache_dir}/weather"),
    )


def run(
    spark: SparkSession,
    input_dir: str,
    cache_dir: str,
    output_dir: str,
    *,
    file_names: Mapping[str, str] | None = None,
    responses_dir: str | None = None,
    max_cities: int | None = None,
    weather_commits: int = 1,
    calendar: Calendar = DEFAULT_CALENDAR,
    missing_markers: Collection[str] = MISSING_MARKERS,
    progress: ProgressCallback = log_progress,
) -> str:
    """Load, geocode, join weather, derive features and export; return the export directory.

    ``input_dir`` contains the seven source files, named ``<name>.csv`` or as in ``file_names``.
    ``responses_dir`` (default: ``input_dir``) contains any landed ``geocode_responses.parquet``
    and ``weather_responses.parquet``. Requests that are still pending are published with the
    export so that a fetcher can process them before the next run. ``max_cities`` limits the
    requests in a trial run but does not filter orders. Malformed CSV records are counted and
    published to ``rejected_records.json`` with their file name and line number.

    The pipeline is safe to rerun, or restart after a failure, on the same directories: it only
    requests data missing from the caches, and each export supersedes the previous one.
    """
    responses = ParquetTables(spark, responses_dir or input_dir)
    geocode_cache, weather_cache = open_caches(spark, cache_dir)

    with scratch_folder(spark, "run") as scratch:
        sources = CsvTables(
            spark, input_dir, missing_markers, file_names, scratch / "sources"
        )
        orders = load_orders(spark, sources, (scratch / "orders").path, progress)
        rejected = materialize(sources.rejected(), (scratch / "rejected").path)
        progress("records rejected", {"records": rejected.count()})

        geocode_requests = enrich.get_pending_geocode_requests(
            orders, geocode_cache, max_cities
        )
        geocode_requests = materialize(geocode_requests, (scratch / "lookups").path)
        progress("coordinates requested", {"cities": geocode_requests.count()})
        enrich.store_geocodes(
            geocode_requests,
            responses.or_empty("geocode_responses"),
            geocode_cache,
            progress,
        )
        # JSON inflates the cache's size estimate, which can make a join shuffle all orders.
        coordinates = materialize(
            geocode_cache.read(), (scratch / "coordinates").path, compact=True
        )

        weather_requests = enrich.get_pending_weather_requests(
            orders, coordinates, weather_cache, max_cities
        )
        weather_requests = materialize(weather_requests, (scratch / "series").path)
        progress("weather requested", {"cities": weather_requests.count()})
        weather_responses = responses.or_empty("weather_responses")
        enrich.store_weather_series(
            weather_requests,
            weather_responses,
            weather_cache,
            weather_commits,
            progress,
        )
        weather = weather_cache.read()

        hot_key_estimator = HotKeyEstimator(orders, CITY, CITY_DAY)
        # Prefilter the weather lookup, since most cities have no orders on most days.
        filtered_weather = prefilter_lookup(
            weather, ["customer_city", "weather_date"], orders, CITY_DAY
        )
        enriched = attach_weather(
            attach_coordinates(orders, coordinates, hot=hot_key_estimator),
            filtered_weather,
            hot_key_estimator,
        )
        cached_cities = weather.select("customer_city").distinct()
        attachments = {
            "rejected_records": rejected,
            "pending_geocodes": geocode_requests.join(
                coordinates, "customer_city", "left_anti"
            ),
            "pending_weather": weather_requests.join(
                cached_cities, "customer_city", "left_anti"
            ),
        }
        fact = with_features(enriched, FACT_SCHEMA)
        return export_star(fact, output_dir, calendar, attachments, progress)

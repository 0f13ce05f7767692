"""Geocoding and weather stages that update the caches from landed responses.

Cached values are never modified. A failed city lookup is cached as a negative result and not
retried, whereas a city whose weather calls failed stays pending.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count

from rainledger.functions.numbers import quotient
from rainledger.operators import geocoding, weather
from rainledger.operators.joins import salt_columns_for_duplicates, lookup_join
from rainledger.operators.ordering import with_global_row_number
from rainledger.operators.orders import purchase_date_bounds
from rainledger.plans.progress import ProgressCallback, log_progress
from rainledger.sources.folders import Folder
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.responses import filter_successful_calls
from rainledger.sources.scratch import materialize, scratch_folder


def get_pending_geocode_requests(
    orders: DataFrame, cache: KeyedTable, max_cities: int | None = None
) -> DataFrame:
    """Return geocoding requests for the cities in ``orders`` that are not yet cached."""
    return geocoding.build_geocode_requests(
        geocoding.select_cities_to_enrich(orders, max_cities), cache.read()
    )


def get_pending_weather_requests(
    orders: DataFrame,
    coordinates: DataFrame,
    store: KeyedTable,
    max_cities: int | None = None,
    dates: DataFrame | None = None,
) -> DataFrame:
    """Return daily weather requests for the geocoded cities in ``orders`` with no stored weather.

    If ``orders`` comes from a join, pass the unjoined table as ``dates`` to avoid recomputing it.
    """
    locations = weather.get_city_locations(orders, coordinates)
    if max_cities:
        with_first_order = locations.join(
            geocoding.get_cities_by_first_order(orders), "customer_city"
        )
        locations = (
            with_first_order.orderBy("first_order_id")
            .limit(max_cities)
            .drop("first_order_id")
        )
    bounds = purchase_date_bounds(orders if dates is None else dates)
    return weather.build_weather_requests(locations, bounds, store.read())


def store_geocodes(
    requests: DataFrame,
    responses: DataFrame,
    cache: KeyedTable,
    progress: ProgressCallback = log_progress,
) -> None:
    """Cache the first geocoding result, successful or not, for each request that has a response."""
    geocodes = geocoding.get_first_geocode_per_city(responses).join(
        requests, "customer_city", "left_semi"
    )
    progress("coordinates stored", {"new_cities": cache.insert(geocodes)})


def store_weather_series(
    requests: DataFrame,
    responses: DataFrame,
    store: KeyedTable,
    num_batches: int = 1,
    progress: ProgressCallback = log_progress,
) -> None:
    """Store the first non-empty series of each requested city; no other response is decoded.

    Each city's series is written atomically. Cities are committed in ``num_batches`` evenly
    sized batches, so an interrupted run keeps its completed batches.
    """
    calls = _filter_matching_responses(requests, responses)
    inserted_count = 0
    with scratch_folder(responses.sparkSession, "series") as scratch:
        for batch_num, batch in enumerate(
            _split_into_batches(
                weather.get_first_series_per_city(calls), num_batches, scratch
            ),
            1,
        ):
            inserted_count += store.insert(weather.explode_weather_series(batch))
            progress(
                "weather stored",
                {"part": batch_num, "parts": num_batches, "new_days": inserted_count},
            )


def store_backfill(
    requests: DataFrame,
    responses: DataFrame,
    store: KeyedTable,
    progress: ProgressCallback = log_progress,
) -> None:
    """Backfill stored series with the days missing from each request's date range.

    All values for a day come from the lowest ``response_id`` containing it. Stored days are unchanged.
    """
    calls = _filter_matching_responses(requests, responses)
    with scratch_folder(responses.sparkSession, "backfill") as scratch:
        missing_days = weather.get_backfill_days(calls, requests, store.read())
        new_days = materialize(missing_days, (scratch / "days").path)
        # The upsert replaces all rows for a city, so its existing days must be included.
        existing_days = store.written().join(
            new_days.select("customer_city").distinct(), "customer_city"
        )
        store.upsert(existing_days.unionByName(new_days))
        progress("weather backfilled", {"new_days": new_days.count()})


def _filter_matching_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the successful daily weather calls for the requested cities."""
    return lookup_join(
        filter_successful_calls(responses, "daily"),
        requests.select("customer_city"),
        ["customer_city"],
        salt_columns_for_duplicates("response_id"),
        how="left_semi",
    )


def _split_into_batches(
    series: DataFrame, num_batches: int, scratch: Folder
) -> Iterator[DataFrame]:
    if num_batches == 1:
        yield series
        return
    numbered = with_global_row_number(
        series, "customer_city", path=(scratch / "series").path
    )
    city_count = numbered.count()
    for batch_index in range(num_batches):
        first = city_count * batch_index // num_batches + 1
        last = city_count * (batch_index + 1) // num_batches
        yield numbered.where(col("position").between(first, last)).drop("position")


def store_enriched(
    orders: DataFrame,
    path: str | None = None,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Store enriched orders and report, from the same pass, how many the caches covered."""
    coverage = Observation()
    materialized = materialize(
        orders.observe(coverage, *_coverage_metrics(orders)), path
    )
    progress("orders enriched", coverage.get)
    return materialized


def report_coverage(
    orders: DataFrame, progress: ProgressCallback = log_progress
) -> DataFrame:
    """Report the :func:`store_enriched` metrics without writing, reading only the required columns."""
    progress("orders enriched", orders.agg(*_coverage_metrics(orders)).first().asDict())
    return orders


def _coverage_metrics(orders: DataFrame) -> list[Column]:
    metrics = [count("*").alias("orders")]
    if "lat" in orders.columns:
        metrics.append(count("lat").alias("orders_with_coordinates"))
    if "temp_mean_c" in orders.columns:
        metrics.append(
            quotient(100 * count("temp_mean_c"), count("*")).alias("weather_pct")
        )
    return metrics

"""Stream raw API responses into the coordinate and weather caches.

The lowest ``response_id`` per city takes precedence, so results do not depend on arrival order.
Imported cities have no response id and are never updated. Responses that cannot replace the
stored data are filtered out before their bodies are parsed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from rainledger.operators.geocoding import get_first_geocode_per_city
from rainledger.operators.joins import salt_columns_for_duplicates, lookup_join
from rainledger.operators.orders import CITY
from rainledger.operators.weather import (
    get_first_series_per_city,
    explode_weather_series,
)
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.responses import filter_successful_calls
from rainledger.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    StaticTable,
    Trigger,
    start_incremental_query,
)


def upsert_coordinates(
    responses: DataFrame, cache: KeyedTable, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert geocoding results into the coordinate cache, including cities with no match."""
    filter_candidates = _build_earliest_response_filter(cache)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        cache.upsert(
            get_first_geocode_per_city(filter_candidates(batch_df, batch)), batch.id
        )

    return start_incremental_query(responses, cache, upsert_batch, trigger)


def upsert_weather(
    responses: DataFrame, store: KeyedTable, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert daily weather into the store. The selected response replaces its city's whole series."""
    filter_candidates = _build_earliest_response_filter(store)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        series = get_first_series_per_city(
            filter_candidates(filter_successful_calls(batch_df, "daily"), batch)
        )
        store.upsert(explode_weather_series(series), batch.id)

    return start_incremental_query(responses, store, upsert_batch, trigger)


def _build_earliest_response_filter(
    table: KeyedTable,
) -> Callable[[DataFrame, MicroBatch], DataFrame]:
    """Build a filter that keeps responses for new cities or with an id below the stored one."""
    inherited_lookup = None
    if table.inherited is not None:
        cities = table.inherited.select(*CITY, "response_id").distinct()
        inherited_lookup = StaticTable(cities, CITY, derived=True)

    def filter_candidates(responses: DataFrame, batch: MicroBatch) -> DataFrame:
        cities = responses.select(*CITY)
        stored_df = batch.stored(table, cities).select(*CITY, "response_id")
        if inherited_lookup:
            stored_df = stored_df.union(batch.relevant(inherited_lookup, cities))
        is_fetched = bool_and(col("response_id").isNotNull())
        stored_ids = stored_df.groupBy(*CITY).agg(
            when(is_fetched, F.min("response_id")).alias("stored_id"),
            lit(True).alias("is_stored"),
        )
        return (
            lookup_join(
                responses, stored_ids, CITY, salt_columns_for_duplicates("response_id")
            )
            .where("is_stored is null or response_id < stored_id")
            .select(*responses.columns)
        )

    return filter_candidates

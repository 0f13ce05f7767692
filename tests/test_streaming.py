"""Streaming results must match batch results regardless of batching, arrival order or restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from rainledger.queries.common_sql import FACT, REVENUE
from rainledger.sources.caches import (
    coordinate_cache,
    import_coordinates,
    weather_store,
)
from rainledger.sources.tables import ParquetTables
from rainledger.streaming import caches, orders
from rainledger.streaming.batches import read_landing
from tests.awkward_tables import generate_edge_case_rows
from tests.builders import make_df, collect_rows, write_table
from tests.comparison import assert_same_table, run_sql
from tests.marketplace import make_daily_response, make_geocode_response

ORDER_STREAMS = {
    "enriched orders": (
        "shop_orders",
        orders.enrich_orders,
        orders.enriched_orders_table,
        ["*"],
        f"SELECT {', '.join(orders.ENRICHED_COLUMNS)} FROM fact",
    ),
    "daily sales": (
        "shop_orders",
        orders.total_daily_sales,
        orders.daily_sales_table,
        ["* except (total_revenue)", "double(total_revenue)"],
        f"""SELECT purchase_date, weather_category, count(*) AS total_orders,
            {REVENUE} AS total_revenue FROM fact GROUP BY ALL""",
    ),
    "review scores": (
        "order_reviews",
        orders.score_reviews,
        orders.review_scores_table,
        ["order_id", "review_rows", "review_score"],
        """SELECT order_id, count(*) AS review_rows, avg(review_score) AS review_score
            FROM order_reviews SEMI JOIN fact USING (order_id) GROUP BY ALL""",
    ),
}


def append_source_files(landing_dir, table_name: str, *batches) -> None:
    for rows in batches:
        write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            table_name,
            rows,
        )


def crash_after_next_write(target, monkeypatch) -> None:
    """Inject a failure after a batch is written but before it is committed to the checkpoint."""

    def with_crash(write):
        def write_then_crash(*args):
            write(*args)
            raise InterruptedError("stopped on purpose")

        return write_then_crash

    for method_name in ("insert", "upsert"):
        monkeypatch.setattr(
            target, method_name, with_crash(getattr(target, method_name))
        )


@pytest.mark.parametrize("static_tables", ["small", "large"])
@pytest.mark.parametrize("name", ORDER_STREAMS)
def test_crash_after_write_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, request, name, static_tables
):
    if static_tables == "large":
        request.getfixturevalue("as_if_large")
    source, job, open_table, columns, expected_sql = ORDER_STREAMS[name]
    rows = generate_edge_case_rows()[source]
    random.Random(name).shuffle(rows)
    landing_dir = tmp_path / "landing"
    table_path = tmp_path / "table"

    def run_stream(target):
        stream_df = read_landing(spark, landing_dir, source, files_per_batch=1)
        job(stream_df, ParquetTables(spark, awkward_dir), target).awaitTermination()

    append_source_files(landing_dir, source, rows[:150], rows[150:300])
    failing_table = open_table(spark, table_path)
    crash_after_next_write(failing_table, monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_stream(failing_table)
    append_source_files(landing_dir, source, rows[300:])
    run_stream(open_table(spark, table_path))

    result_df = open_table(spark, table_path).read().selectExpr(*columns)
    assert_same_table(result_df, run_sql(f"WITH {FACT} {expected_sql}", awkward_dir))


def test_coordinate_upsert_keeps_lowest_lookup_id_even_if_failed_and_late(
    spark, tmp_path
):
    cache = coordinate_cache(spark, tmp_path / "cache")
    import_coordinates(cache, make_df(spark, "city_coordinates", [("old", None, None)]))
    initial_responses = [
        make_geocode_response(5, "a", 5.0),
        make_geocode_response(6, "b", 6.0),
    ]
    late_responses = [
        make_geocode_response(1, "a", None),
        make_geocode_response(2, "old", 2.0),
        make_geocode_response(7, "b", 7.0),
    ]
    for rows in (initial_responses, late_responses + initial_responses):
        append_source_files(tmp_path / "landing", "geocode_responses", rows)
        stream_df = read_landing(spark, tmp_path / "landing", "geocode_responses")
        caches.upsert_coordinates(stream_df, cache).awaitTermination()

    assert sorted(collect_rows(cache.read())) == [
        ("a", None, None, 1),
        ("b", 6.0, -40.5, 6),
        ("old", None, None, None),
    ]


def test_lower_response_id_replaces_entire_series_even_with_fewer_days(spark, tmp_path):
    day = date(2018, 1, 1)
    store = weather_store(
        spark, tmp_path / "store", make_df(spark, "daily_weather", [("old", day)])
    )
    two_day_response = make_daily_response(5, "a", {"2018-01-01": 5, "2018-01-02": 5})
    late_responses = [
        make_daily_response(1, "a", {"not a date": 1}),
        make_daily_response(2, "a", {"2018-01-01": 2}, status=500),
        make_daily_response(3, "a", {"2018-01-01": 3}),
        make_daily_response(4, "old", {"2018-01-01": 4}),
    ]
    for rows in ([two_day_response], late_responses, [two_day_response]):
        append_source_files(tmp_path / "landing", "weather_responses", rows)
        stream_df = read_landing(spark, tmp_path / "landing", "weather_responses")
        caches.upsert_weather(stream_df, store).awaitTermination()

    weather_df = store.read().select(
        "customer_city", "weather_date", "rain_mm", "response_id"
    )
    assert sorted(collect_rows(weather_df)) == [
        ("a", day, 3.0, 3),
        ("old", day, None, None),
    ]

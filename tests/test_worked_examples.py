"""Test diagnostic and weather queries on a small synthetic dataset with hand-computed results."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from rainledger.queries import enrichment
from rainledger.sources.caches import import_weather, weather_store
from rainledger.sources.tables import ParquetTables
from tests.builders import collect_row_counts, collect_rows, write_tables
from tests.marketplace import make_daily_response


def day(day_of_month):
    return date(2018, 1, day_of_month)


def make_timestamp(day_of_month, hour=12, minute=0):
    return datetime(2018, 1, day_of_month, hour, minute)


def order(
    order_id, customer_id, purchase_day, delivered_at=None, estimated_delivery=None
):
    return (
        order_id,
        customer_id,
        "delivered",
        purchase_day and make_timestamp(purchase_day),
        None,
        delivered_at,
        estimated_delivery,
    )


def weather(city, day_of_month, rain_mm, temperature=20.0):
    return city, day(day_of_month), None, None, temperature, rain_mm, None, None


def make_reading(temperature, humidity, **extra_fields):
    return {"main": {"temp": temperature, "humidity": humidity}, **extra_fields}


def make_history_response(response_id, timestamp, *readings):
    return (
        response_id,
        "history",
        "belém",
        timestamp,
        make_timestamp(20),
        200,
        json.dumps({"list": readings}),
    )


STORM_READING = make_reading(
    0, 100, wind={"speed": 10}, rain={"1h": 3}, weather=[{"main": "Rain"}]
)
SHOP_TABLES = {
    "shop_customers": [
        ("c1", "belém", "PA"),
        ("c2", "belém", "PB"),
        ("c3", " Belem", "PA"),
        ("c4", "vizinha", "PA"),
        ("c5", "perdida", "AM"),
        ("c6", "sem pedidos", "AM"),
    ],
    "shop_orders": [
        order("o1", "c1", 1, make_timestamp(10, 0), make_timestamp(8, 0)),
        order("o2", "c1", 1, make_timestamp(7, 0), make_timestamp(8, 0)),
        order("o3", "c1", 2),
        order("o4", "c2", 3),
        order("o5", "c1", 9),
        order("o6", "c1", 11),
        order("o7", "c3", 1),
        order("o8", "c4", 1),
        order("o9", "c5", 1),
        order("o10", "stranger", 1),
        order("o11", None, None),
    ],
    "order_items": [
        ("o1", 1, "p1", Decimal(30)),
        ("o2", 1, "p1", Decimal(10)),
        ("o3", 1, "p2", Decimal(50)),
        ("gone", 1, None, Decimal(1)),
    ],
    "products": [("p1", "capas"), ("p2", "redes"), ("p3", None)],
    "category_translations": [("capas", "coats"), ("velas", "candles")],
    "order_payments": [("o1",), ("o1",), (None,)],
    "city_coordinates": [
        ("belém", -1.0, -48.0),
        ("vizinha", -1.5, -48.0),
        ("perdida", None, None),
    ],
    "daily_weather": [
        weather("belém", 1, 5.0),
        weather("belém", 2, 0.0),
        weather("belém", 3, 0.0, math.nan),
        weather("belém", 4, 1.0),
        *(weather("belém", day_of_month, 0.5) for day_of_month in (5, 6, 7)),
    ],
    "weather_responses": [
        *[
            make_history_response(
                1, make_timestamp(1, 12, 30), make_reading(0, 0), make_reading(9, 9)
            )
        ]
        * 2,
        make_history_response(2, make_timestamp(1, 20), make_reading(5, 50)),
        make_history_response(3, make_timestamp(2, 12)),
        (
            4,
            "current",
            "vizinha",
            None,
            make_timestamp(20),
            200,
            json.dumps(STORM_READING),
        ),
        (5, "current", "belém", None, make_timestamp(20), None, None),
        make_daily_response(
            6, "belém", {"2018-01-07": 9, "2018-01-08": 9, "2018-01-10": 2}
        ),
        make_daily_response(7, "belém", {"2018-01-09": 0, "2018-01-10": 30}),
    ],
}
# Heat index at 25 °C and 60% humidity (the defaults), 20 °C and 60%, and 20 °C and 25%.
DEFAULT_HEAT = 27.25
MILD_HEAT = 20.62
DRY_HEAT = 17.92
ORDERS_WITHOUT_OBSERVATIONS = ["o3", "o4", "o5", "o6", "o7", "o9", "o10", "o11"]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.mark.parametrize("series_are", ["inherited", "written"])
def test_backfill_inserts_only_missing_dates_and_is_idempotent(
    spark, shop_dir, tmp_path, series_are
):
    store_path = tmp_path / "store"
    existing_df = ParquetTables(spark, shop_dir)["daily_weather"]
    if series_are == "written":
        import_weather(weather_store(spark, store_path), existing_df)
        shop_dir = write_tables(tmp_path / "shop", SHOP_TABLES | {"daily_weather": []})

    merged_df = enrichment.backfill_weather_store(spark, shop_dir, str(store_path))
    actual_rows = sorted(
        collect_rows(merged_df.select("weather_date", "rain_mm", "response_id"))
    )
    existing_rows = [(row[1], row[5], None) for row in SHOP_TABLES["daily_weather"]]
    assert actual_rows == [*existing_rows, (day(9), 0, 7), (day(10), 2, 6)]

    files_before_rerun = sorted(store_path.rglob("*"))
    assert collect_row_counts(
        enrichment.backfill_weather_store(spark, shop_dir, str(store_path))
    ) == collect_row_counts(merged_df)
    assert sorted(store_path.rglob("*")) == files_before_rerun

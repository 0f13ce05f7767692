"""The fact table: one row per delivered order."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainledger.functions.numbers import nan_to_null, integer_or_null
from rainledger.operators import rollups
from rainledger.operators.features import resolve_source_columns, with_features
from rainledger.operators.joins import HotKeyEstimator
from rainledger.operators.orders import (
    CITY,
    CUSTOMER,
    DAY,
    WEATHER_COLUMNS,
    attach_coordinates,
    attach_customers,
    attach_rollups,
    attach_weather,
    filter_delivered_orders,
    estimate_hot_city_days,
)
from rainledger.sources.caches import label_weather_days
from rainledger.sources.tables import Tables

# The published columns of the fact table, in order.
FACT_SCHEMA = {
    "order_id": "string",
    "customer_id": "string",
    "purchase_date": "date",
    "purchase_year": "bigint",
    "purchase_month": "bigint",
    "purchase_dow": "string",
    "purchase_hour": "bigint",
    "customer_city": "string",
    "customer_state": "string",
    "region": "string",
    "main_category": "string",
    "order_revenue": "double",
    "order_freight": "double",
    "total_payment": "double",
    "items_count": "bigint",
    "ticket_medio": "double",
    "installments": "bigint",
    "payment_type": "string",
    "review_score": "double",
    "is_weekend": "boolean",
    "is_rainy": "boolean",
    "is_late": "boolean",
    "season": "string",
    "period_of_day": "string",
    "temp_mean_c": "double",
    "temp_max_c": "double",
    "temp_min_c": "double",
    "rain_mm": "double",
    "wind_kmh": "double",
    "weather_desc": "string",
    "weather_category": "string",
    "temp_band": "string",
    "heat_index": "double",
    "delivery_delay_days": "bigint",
    "lat": "double",
    "lon": "double",
}

_LOCATION_COLUMNS = {"customer_city", "customer_state"}
_COORDINATE_COLUMNS = {"lat", "lon"}
_WEATHER_COLUMNS = set(WEATHER_COLUMNS)
_ITEM_COLUMNS = {"order_revenue", "order_freight", "items_count", "main_category"}
_PAYMENT_COLUMNS = {"total_payment", "installments", "payment_type"}


def build_fact(tables: Tables, columns: Iterable[str] = FACT_SCHEMA) -> DataFrame:
    """Build the requested columns for every delivered order, keeping money as exact decimals.

    Only the tables those columns require are read: Spark cannot eliminate an unused join because
    it does not know that the join keys are unique. Customers and weather are joined while the
    order rows are still narrow, and the roll-ups are joined last.
    """
    columns = list(dict.fromkeys(columns))
    required_columns = resolve_source_columns(columns)
    orders = with_features(
        filter_delivered_orders(tables["shop_orders"]), ["purchase_date"]
    )

    if required_columns & (_LOCATION_COLUMNS | _COORDINATE_COLUMNS | _WEATHER_COLUMNS):
        customers = tables["shop_customers"]
        order_hot_keys = HotKeyEstimator(orders, CUSTOMER, DAY)
        customer_hot_keys = HotKeyEstimator(customers, CITY)
        if required_columns & _COORDINATE_COLUMNS:
            coordinates = tables["city_coordinates"]
            customers = attach_coordinates(
                customers, coordinates, "customer_id", customer_hot_keys
            )
        orders = attach_customers(orders, customers, order_hot_keys)
        if required_columns & _WEATHER_COLUMNS:
            weather = label_weather_days(tables["daily_weather"])
            orders = attach_weather(
                orders,
                weather,
                lambda _: estimate_hot_city_days(order_hot_keys, customer_hot_keys),
            )
    orders = attach_rollups(orders, *_build_rollups(tables, required_columns))
    return with_features(orders, columns).select(*columns)


def _build_rollups(tables: Tables, required_columns: set[str]) -> Iterable[DataFrame]:
    if required_columns & _ITEM_COLUMNS:
        items = tables["order_items"]
        if "main_category" in required_columns:
            translations = tables["category_translations"]
            products = rollups.translate_categories(tables["products"], translations)
            items = rollups.attach_item_categories(items, products)
        yield rollups.roll_up_items(items)
    if required_columns & _PAYMENT_COLUMNS:
        yield rollups.roll_up_payments(tables["order_payments"])
    if "review_score" in required_columns:
        yield rollups.roll_up_reviews(tables["order_reviews"])


def load_fact(tables: Tables, columns: Iterable[str] = FACT_SCHEMA) -> DataFrame:
    """Read the fact table from an export without joins, or fall back to :func:`build_fact`.

    An export has ``fact_orders`` but no ``shop_orders``. A fact table stored alongside the source
    tables may be stale, so it is ignored.
    """
    if "shop_orders" in tables or "fact_orders" not in tables:
        return build_fact(tables, columns)
    columns = list(dict.fromkeys(columns))
    return with_features(tables["fact_orders"], columns).select(*columns)


def coerce_numeric(orders: DataFrame) -> DataFrame:
    """Cast the numeric fact columns to their published types; invalid values become null."""
    coerced = {}
    for name, actual_type in orders.dtypes:
        target_type = FACT_SCHEMA.get(name)
        if target_type == "double":
            coerced[name] = nan_to_null(col(name).try_cast("double"))
        elif target_type == "bigint" and actual_type != "bigint":
            coerced[name] = integer_or_null(col(name).try_cast("double"))
    return orders.withColumns(coerced)


def select_published_columns(orders: DataFrame) -> DataFrame:
    """Select and cast the published columns in schema order, skipping any missing ones."""
    return coerce_numeric(orders).select(
        *(name for name in FACT_SCHEMA if name in orders.columns)
    )

"""Schemas of the input tables. Files may have extra columns and any column order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

MONEY = "decimal(18,2)"

DAILY_READINGS: Schema = {
    "temp_max_c": "double",
    "temp_min_c": "double",
    "temp_mean_c": "double",
    "rain_mm": "double",
    "wind_kmh": "double",
    "wmo_code": "int",
}

SOURCES: Mapping[str, Schema] = {
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "price": MONEY,
        "freight_value": MONEY,
    },
    "products": {"product_id": "string", "product_category_name": "string"},
    "category_translations": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "shop_customers": {
        "customer_id": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_payments": {
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": MONEY,
    },
    "order_reviews": {
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_message": "string",
    },
}

CACHES: Mapping[str, Schema] = {
    "city_coordinates": {"customer_city": "string", "lat": "double", "lon": "double"},
    "daily_weather": {
        "customer_city": "string",
        "weather_date": "date",
        **DAILY_READINGS,
    },
}

LANDING_TABLES: Mapping[str, Schema] = {
    "geocode_responses": {
        "response_id": "bigint",
        "customer_city": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "response_body": "string",
    },
    "weather_responses": {
        "response_id": "bigint",
        "endpoint": "string",
        "customer_city": "string",
        "requested_for": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "response_body": "string",
    },
    "csv_records": {
        "record_id": "bigint",
        "file_name": "string",
        "dataset": "string",
        "header_line": "string",
        "record_text": "string",
    },
}

TABLES: Mapping[str, Schema] = {**SOURCES, **CACHES, **LANDING_TABLES}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {type_name}" for name, type_name in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    columns = [
        f"cast(null as {type_name}) as `{name}`" for name, type_name in schema.items()
    ]
    return spark.range(0).selectExpr(*columns)

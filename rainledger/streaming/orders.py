"""Streaming jobs for orders and reviews. Each uses a startup snapshot of the static tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from rainledger.functions.numbers import MONEY_TOTAL_TYPE, quotient
from rainledger.operators.fact import FACT_SCHEMA
from rainledger.operators.features import with_features
from rainledger.operators.joins import HotKeyEstimator
from rainledger.operators.orders import (
    CITY,
    CITY_DAY,
    CUSTOMER,
    attach_coordinates,
    attach_customers,
    attach_rollups,
    attach_weather,
    filter_delivered_orders,
)
from rainledger.operators.rollups import roll_up_items
from rainledger.sources.caches import label_weather_days
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.tables import Tables
from rainledger.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    StaticTable,
    Trigger,
    start_incremental_query,
)

ENRICHED_COLUMNS = (
    "order_id",
    "purchase_date",
    "customer_city",
    "customer_state",
    "lat",
    "lon",
    "temp_mean_c",
    "rain_mm",
    "weather_category",
    "is_rainy",
    "is_late",
)
DAILY_SALES_SCHEMA = {
    "purchase_date": "date",
    "weather_category": "string",
    "total_orders": "bigint",
    "total_revenue": MONEY_TOTAL_TYPE,
}
REVIEW_SCORES_SCHEMA = {
    "order_id": "string",
    "review_rows": "bigint",
    "scored_rows": "bigint",
    "score_sum": "double",
    "review_score": "double",
}


def enriched_orders_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = {name: FACT_SCHEMA[name] for name in ENRICHED_COLUMNS}
    return KeyedTable(spark, path, schema, ["order_id"])


def daily_sales_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, DAILY_SALES_SCHEMA, ["purchase_date", "weather_category"]
    )


def review_scores_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, REVIEW_SCORES_SCHEMA, ["order_id"])


def enrich_orders(
    orders: DataFrame,
    tables: Tables,
    target: KeyedTable,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Enrich delivered orders with location and weather, and append them to ``target``."""
    customers = _build_customer_lookup(tables)
    weather = _build_weather_lookup(tables)
    coordinates = StaticTable(tables["city_coordinates"], CITY)

    def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with_location = _with_location_and_date(
            filter_delivered_orders(batch_df), customers, batch
        )
        hot_key_estimator = HotKeyEstimator(with_location, CITY, CITY_DAY)
        with_coordinates = attach_coordinates(
            with_location,
            batch.relevant(coordinates, with_location),
            hot=hot_key_estimator,
        )
        enriched = attach_weather(
            with_coordinates, batch.relevant(weather, with_location), hot_key_estimator
        )
        target.insert(with_features(enriched, ENRICHED_COLUMNS), batch.id)

    return start_incremental_query(orders, target, append_batch, trigger)


def total_daily_sales(
    orders: DataFrame,
    tables: Tables,
    target: KeyedTable,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain order counts and revenue per purchase date and weather category.

    Late-arriving orders update the totals for their original purchase date.
    """
    customers = _build_customer_lookup(tables)
    weather = _build_weather_lookup(tables)
    order_totals = roll_up_items(tables["order_items"]).select(
        "order_id", "order_revenue"
    )
    revenues = StaticTable(order_totals, ["order_id"], derived=True)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        delivered = filter_delivered_orders(batch_df)
        with_location = _with_location_and_date(delivered, customers, batch)
        sales = attach_weather(with_location, batch.relevant(weather, with_location))
        sales = attach_rollups(sales, batch.relevant(revenues, delivered))
        increments = sales.groupBy(*target.keys).agg(
            count("*").alias("total_orders"),
            F.sum("order_revenue").alias("total_revenue"),
        )
        target.upsert(_compute_updated_totals(target, increments, batch), batch.id)

    return start_incremental_query(orders, target, upsert_batch, trigger)


def score_reviews(
    reviews: DataFrame,
    tables: Tables,
    target: KeyedTable,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the mean review score per delivered order. Reviews of other orders are dropped."""
    delivered_order_ids = StaticTable(
        filter_delivered_orders(tables["shop_orders"]).select("order_id"), ["order_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        increments = batch_df.groupBy("order_id").agg(
            count("*").alias("review_rows"),
            count("review_score").alias("scored_rows"),
            F.sum(col("review_score").cast("double")).alias("score_sum"),
        )
        orders = batch.relevant(delivered_order_ids, increments)
        totals = _compute_updated_totals(
            target, increments.join(orders, "order_id", "left_semi"), batch
        )
        mean_score = quotient(col("score_sum"), col("scored_rows"))
        target.upsert(totals.withColumn("review_score", mean_score), batch.id)

    return start_incremental_query(reviews, target, upsert_batch, trigger)


def _build_customer_lookup(tables: Tables) -> StaticTable:
    return StaticTable(tables["shop_customers"], CUSTOMER)


def _build_weather_lookup(tables: Tables) -> StaticTable:
    daily_weather = label_weather_days(tables["daily_weather"])
    return StaticTable(
        daily_weather.withColumn("purchase_date", col("weather_date")), CITY_DAY
    )


def _with_location_and_date(
    orders: DataFrame, customers: StaticTable, batch: MicroBatch
) -> DataFrame:
    with_location = attach_customers(orders, batch.relevant(customers, orders))
    return with_features(with_location, ["purchase_date"])


def _compute_updated_totals(
    target: KeyedTable, increments: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return updated totals for the keys in ``increments``. Key matching is null-safe."""
    metric_columns = [name for name in increments.columns if name not in target.keys]
    stored_totals = batch.stored(target, increments).select(*increments.columns)
    return (
        increments.withColumn("changed", lit(True))
        .unionByName(stored_totals, allowMissingColumns=True)
        .groupBy(*target.keys)
        .agg(
            bool_or("changed").alias("changed"),
            *(F.sum(name).alias(name) for name in metric_columns)
        )
        .where("changed")
    )

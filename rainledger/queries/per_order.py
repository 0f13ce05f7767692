"""Queries that return one row per order."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import rollups
from rainledger.operators.fact import (
    FACT_SCHEMA,
    coerce_numeric,
    select_published_columns,
)
from rainledger.operators.features import with_features
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact
from rainledger.sources.tables import ParquetTables


def revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, freight, item count and average ticket for each order with line items."""
    totals = rollups.roll_up_items(ParquetTables(spark, data_dir)["order_items"])
    return coerce_numeric(with_features(totals, ["ticket_medio"]))


REVENUE_PER_ORDER_SQL = f"""WITH {sql.ITEM_TOTALS}
SELECT * REPLACE (order_revenue::DOUBLE AS order_revenue, order_freight::DOUBLE AS order_freight)
FROM item_totals"""


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent English category, or 'unknown', for each order with line items."""
    tables = ParquetTables(spark, data_dir)
    products = rollups.translate_categories(
        tables["products"], tables["category_translations"]
    )
    line_items = rollups.attach_item_categories(tables["order_items"], products)
    return rollups.roll_up_items(line_items).select("order_id", "main_category")


DOMINANT_CATEGORY_SQL = f"WITH {sql.MAIN_CATEGORIES} SELECT * FROM main_categories"


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total paid, maximum installments and most frequent type per order with payments."""
    payments = ParquetTables(spark, data_dir)["order_payments"]
    return coerce_numeric(rollups.roll_up_payments(payments))


PAYMENTS_PER_ORDER_SQL = f"""WITH {sql.PAYMENT_TOTALS}
SELECT * REPLACE (total_payment::DOUBLE AS total_payment) FROM payment_totals"""


def reviews_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score for each order with reviews."""
    return rollups.roll_up_reviews(ParquetTables(spark, data_dir)["order_reviews"])


REVIEWS_PER_ORDER_SQL = f"WITH {sql.REVIEW_SCORES} SELECT * FROM review_scores"

_FEATURES = (
    "season",
    "temp_band",
    "is_rainy",
    "ticket_medio",
    "region",
    "period_of_day",
    "is_late",
    "heat_index",
)


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight derived features for each delivered order."""
    return read_fact(spark, data_dir, "order_id", *_FEATURES)


ORDER_FEATURES_SQL = (
    f"WITH {sql.FACT} SELECT order_id, {', '.join(_FEATURES)} FROM fact"
)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 36-column fact table from the sources and both caches, without a cache refresh."""
    return select_published_columns(read_fact(spark, data_dir, *FACT_SCHEMA))


FACT_ORDERS_SQL = f"WITH {sql.FACT} {sql.PUBLISHED_FACT}"

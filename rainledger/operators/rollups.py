"""Aggregate order items, payments and reviews to one row per order.

Each roll-up is a single aggregation with a map-side combine, so even a huge order shuffles
only one row per task. Duplicate rows are counted; rows with a null ``order_id`` are dropped.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, mode

from rainledger.functions.numbers import zero_if_null
from rainledger.operators.joins import salt_columns_for_duplicates, lookup_join

UNKNOWN_CATEGORY = "unknown"


def translate_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add ``product_category_name_english``, null where there is no translation."""
    return lookup_join(
        products, translations, ["product_category_name"], ["product_id"]
    )


def attach_item_categories(
    items: DataFrame, translated_products: DataFrame
) -> DataFrame:
    """Add each item's English category, null for an unknown product."""
    categories = translated_products.select(
        "product_id", "product_category_name_english"
    )
    return lookup_join(
        _drop_null_order_ids(items),
        categories,
        ["product_id"],
        salt_columns_for_duplicates("order_id"),
    )


def roll_up_items(items: DataFrame) -> DataFrame:
    """Compute each order's exact revenue (excluding freight), freight and count of non-null item ids.

    If ``items`` comes from :func:`attach_item_categories`, also compute ``main_category``, the
    most frequent category, in the same pass.
    """
    aggregations = [
        zero_if_null(F.sum("price")).alias("order_revenue"),
        zero_if_null(F.sum("freight_value")).alias("order_freight"),
        count("order_item_id").alias("items_count"),
    ]
    if "product_category_name_english" in items.columns:
        category = _most_frequent("product_category_name_english")
        aggregations.append(
            coalesce(category, lit(UNKNOWN_CATEGORY)).alias("main_category")
        )
    return _group_by_order(items).agg(*aggregations)


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Compute each order's total payment, maximum installment count and most frequent payment type."""
    return _group_by_order(payments).agg(
        zero_if_null(F.sum("payment_value")).alias("total_payment"),
        F.max("payment_installments").alias("installments"),
        _most_frequent("payment_type").alias("payment_type"),
    )


def roll_up_reviews(reviews: DataFrame) -> DataFrame:
    """Compute each order's mean review score."""
    return _group_by_order(reviews).agg(avg("review_score").alias("review_score"))


def _drop_null_order_ids(df: DataFrame) -> DataFrame:
    return df.where("order_id is not null")


def _group_by_order(df: DataFrame) -> GroupedData:
    return _drop_null_order_ids(df).groupBy("order_id")


def _most_frequent(column: str) -> Column:
    """Return the most frequent non-null value; ties go to the lowest by code point."""
    return mode(column, deterministic=True)

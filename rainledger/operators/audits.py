"""Profiling and data-quality checks for the source tables, caches and landed API responses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from rainledger.functions.numbers import quotient, zero_if_null
from rainledger.operators.subtotals import group_with_grand_total
from rainledger.sources.responses import is_usable
from rainledger.sources.sizes import repartition_for_parallelism
from rainledger.sources.tables import Tables

# Maps each parent table to its key and the child tables that reference it.
FOREIGN_KEYS = {
    "shop_customers": ("customer_id", ("shop_orders",)),
    "shop_orders": ("order_id", ("order_items", "order_payments", "order_reviews")),
    "products": ("product_id", ("order_items",)),
    "category_translations": ("product_category_name", ("products",)),
}

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def profile_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the order count, purchase date range and distinct city count."""
    return orders.agg(
        count("*").alias("orders"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        count_distinct("customer_city").alias("cities"),
    )


def estimate_monthly_distinct_counts(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers and cities, per month and overall.

    The grand total merges the monthly HLL sketches, avoiding a second pass over the orders.
    """

    def build_sketch(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), SKETCH_BITS)

    monthly_sketches = orders.groupBy(
        col("purchase_year_month").alias("year_month")
    ).agg(
        count("*").alias("orders"),
        build_sketch("customer_id").alias("customers"),
        build_sketch("customer_city").alias("cities"),
    )
    return group_with_grand_total(monthly_sketches, "year_month").agg(
        _sum_or_zero("orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("cities")).alias("approx_cities"),
    )


def coverage_by_state(orders: DataFrame) -> DataFrame:
    """Count orders with a latitude and orders with a mean temperature, per state and overall."""
    counts = {
        "orders": count("*"),
        "orders_with_coordinates": count("lat"),
        "orders_with_weather": count("temp_mean_c"),
    }
    state_counts = orders.groupBy("customer_state").agg(
        *(c.alias(name) for name, c in counts.items())
    )
    return (
        group_with_grand_total(state_counts, "customer_state")
        .agg(*map(_sum_or_zero, counts))
        .withColumn(
            "weather_pct", quotient(100 * col("orders_with_weather"), col("orders"))
        )
    )


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Return one row per foreign key, counting the rows that the load would leave unmatched."""
    audits = [
        _audit_parent(tables, parent, *spec) for parent, spec in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def _audit_parent(
    tables: Tables, parent: str, key: str, children: tuple[str, ...]
) -> DataFrame:
    """Check referential integrity between a parent table and its children.

    Counts every table's rows per key in one shuffle, avoiding a join that hot keys could skew.
    """
    table_names = (parent, *children)
    tagged_keys = [
        tables[name].select(col(key).alias("key"), lit(index).alias("member"))
        for index, name in enumerate(table_names)
    ]
    key_counts = (
        reduce(DataFrame.unionByName, tagged_keys)
        .groupBy("key")
        .agg(
            *(
                count_if(col("member") == i).alias(name)
                for i, name in enumerate(table_names)
            )
        )
    )
    has_key = col("key").isNotNull()
    parent_count = col(parent)

    def audit_child(child: str) -> Column:
        child_count = col(child)
        metrics = {
            "child_rows": F.sum(child_count),
            "null_keys": F.sum(when(~has_key, child_count)),
            "orphan_rows": F.sum(when(has_key & (parent_count == 0), child_count)),
            "childless_parents": F.sum(
                when(~has_key | (child_count == 0), parent_count)
            ),
            "max_children": F.max(when(has_key & (parent_count > 0), child_count)),
        }
        return struct(
            lit(child).alias("child_table"),
            lit(parent).alias("parent_table"),
            *(zero_if_null(metric).alias(name) for name, metric in metrics.items()),
        )

    return key_counts.agg(array(*map(audit_child, children)).alias("links")).select(
        inline("links")
    )


def find_multi_state_cities(orders: DataFrame) -> DataFrame:
    """Find city names that occur in multiple states, and count orders outside the main state."""
    locations = orders.select("customer_city", "customer_state").dropna()
    by_count_desc = struct(-col("count"), "customer_state")
    return (
        locations.groupBy("customer_city", "customer_state")
        .count()
        .groupBy("customer_city")
        .agg(
            count("*").alias("states"),
            F.sum("count").alias("orders"),
            min_by("customer_state", by_count_desc).alias("main_state"),
            (F.sum("count") - F.max("count")).alias("other_state_orders"),
        )
        .where("states > 1")
    )


def summarize_api_responses(responses: DataFrame) -> DataFrame:
    """Count landed rows, distinct responses, cities and usable responses by endpoint and status."""
    group_keys = ("endpoint", "http_status")
    return (
        repartition_for_parallelism(responses)
        .groupBy(
            *group_keys, "customer_city", "response_id", is_usable().alias("is_usable")
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("landed_rows"),
            count("*").alias("responses"),
            count_distinct("customer_city").alias("cities"),
            count_if("is_usable").alias("usable"),
        )
    )


def _sum_or_zero(name: str) -> Column:
    return zero_if_null(F.sum(name)).alias(name)

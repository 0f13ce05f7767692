"""Data profiling queries and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import audits, weather_gaps
from rainledger.operators.orders import purchase_date_bounds
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact
from rainledger.sources.tables import ParquetTables


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delivered orders: row count, purchase date range and distinct city count."""
    return audits.profile_orders(
        read_fact(spark, data_dir, "purchase_date", "customer_city")
    )


ORDER_PROFILE_SQL = f"""WITH {sql.DELIVERED}
SELECT count(*) AS orders, min(purchase_date) AS first_purchase_date,
    max(purchase_date) AS last_purchase_date, count(DISTINCT customer_city) AS cities
FROM delivered"""


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and cities per month and overall to profile a load cheaply."""
    orders = read_fact(
        spark, data_dir, "purchase_year_month", "customer_id", "customer_city"
    )
    return audits.estimate_monthly_distinct_counts(orders)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cached coordinate and weather coverage of delivered orders, per state and overall."""
    orders = read_fact(spark, data_dir, "customer_state", "lat", "temp_mean_c")
    return audits.coverage_by_state(orders)


ENRICHMENT_COVERAGE_SQL = f"""WITH {sql.FACT}
SELECT grouping(customer_state) = 1 AS is_total, customer_state, count(*) AS orders,
    count(lat) AS orders_with_coordinates, count(temp_mean_c) AS orders_with_weather,
    100 * count(temp_mean_c) / nullif(count(*), 0) AS weather_pct
FROM fact GROUP BY ROLLUP (customer_state)"""


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the load's six foreign keys, counting rows it would silently leave unmatched."""
    return audits.audit_foreign_keys(ParquetTables(spark, data_dir))


def _foreign_key_audit_sql(child: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table,
    (SELECT count(*) FROM {child}) AS child_rows,
    (SELECT count(*) FROM {child} WHERE {key} IS NULL) AS null_keys,
    (SELECT count({key}) FROM {child} ANTI JOIN {parent} USING ({key})) AS orphan_rows,
    (SELECT count(*) FROM {parent} ANTI JOIN {child} USING ({key})) AS childless_parents,
    (SELECT coalesce(max(children), 0) FROM (
        SELECT count(*) AS children FROM {child} JOIN {parent} USING ({key}) GROUP BY {key}
    )) AS max_children
"""


SOURCE_LINK_AUDIT_SQL = "UNION ALL".join(
    [
        _foreign_key_audit_sql("shop_orders", "shop_customers", "customer_id"),
        _foreign_key_audit_sql("order_items", "shop_orders", "order_id"),
        _foreign_key_audit_sql("order_payments", "shop_orders", "order_id"),
        _foreign_key_audit_sql("order_reviews", "shop_orders", "order_id"),
        _foreign_key_audit_sql("order_items", "products", "product_id"),
        _foreign_key_audit_sql(
            "products", "category_translations", "product_category_name"
        ),
    ]
)


def ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that occur in multiple states and therefore share coordinates and weather."""
    order_locations = read_fact(spark, data_dir, "customer_city", "customer_state")
    return audits.find_multi_state_cities(order_locations)


AMBIGUOUS_CITY_NAMES_SQL = f"""WITH {sql.DELIVERED}, places AS (
    SELECT customer_city, customer_state, count(*) AS n FROM delivered
    WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL GROUP BY ALL
)
SELECT customer_city, count(*) AS states, sum(n)::BIGINT AS orders,
    first(customer_state ORDER BY n DESC, customer_state) AS main_state,
    (sum(n) - max(n))::BIGINT AS other_state_orders
FROM places GROUP BY customer_city HAVING count(*) > 1"""


def _load_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_fact(spark, data_dir, "customer_city", "purchase_date")
    return weather_gaps.compute_city_coverage(
        ParquetTables(spark, data_dir)["daily_weather"], orders
    )


def weather_store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in order coverage for stored weather series, which a refresh never extends."""
    bounds = purchase_date_bounds(read_fact(spark, data_dir, "purchase_date"))
    return weather_gaps.find_store_gaps(_load_city_coverage(spark, data_dir), bounds)


WEATHER_STORE_GAPS_SQL = f"""WITH {sql.FACT}, series AS (
    SELECT customer_city, min(weather_date) AS first_day, max(weather_date) AS last_day,
        count(*) AS stored_days, count(*) - count(temp_mean_c) AS days_without_temperature
    FROM weather GROUP BY ALL
)
SELECT *,
    (SELECT count(purchase_date) FROM fact WHERE customer_city = s.customer_city) AS orders,
    (SELECT count(purchase_date) FROM fact
        WHERE customer_city = s.customer_city AND weather_category IS NULL) AS uncovered_orders,
    coalesce((SELECT max(purchase_date) FROM fact) > last_day
        OR (SELECT min(purchase_date) FROM fact) < first_day, false) AS is_stale
FROM series s"""


def weather_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build backfill requests for purchase dates missing from the stored weather series."""
    coordinates = ParquetTables(spark, data_dir)["city_coordinates"]
    return weather_gaps.build_backfill_requests(
        _load_city_coverage(spark, data_dir), coordinates
    )


WEATHER_BACKFILL_REQUESTS_SQL = f"""WITH {sql.FACT}
SELECT customer_city, lat, lon, min(purchase_date) AS start_date, max(purchase_date) AS end_date,
    count(*) AS uncovered_orders
FROM fact SEMI JOIN daily_weather USING (customer_city)
WHERE purchase_date IS NOT NULL AND weather_category IS NULL AND lat + lon IS NOT NULL
GROUP BY ALL"""


def missing_weather_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders with no mean temperature, and their distinct cities, by reason."""
    coordinates = ParquetTables(spark, data_dir)["city_coordinates"]
    return weather_gaps.summarize_missing_reasons(
        _load_city_coverage(spark, data_dir), coordinates
    )


MISSING_WEATHER_REASONS_SQL = f"""WITH {sql.FACT}
SELECT CASE WHEN purchase_date IS NULL THEN 'no purchase time'
        WHEN customer_city IS NULL THEN 'no city'
        WHEN weather_category IS NOT NULL THEN 'no temperature reading'
        WHEN customer_city IN (SELECT customer_city FROM weather) THEN 'day not in series'
        WHEN lat IS NOT NULL THEN 'series not fetched'
        WHEN customer_city IN (SELECT customer_city FROM coordinates) THEN 'city not found'
        ELSE 'city not looked up' END AS reason,
    count(*) AS orders, count(DISTINCT customer_city) AS cities
FROM fact WHERE temp_mean_c IS NULL GROUP BY 1"""


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names without coordinates that are spelling variants of a geocoded city."""
    coordinates = ParquetTables(spark, data_dir)["city_coordinates"]
    return weather_gaps.find_spelling_variants(
        read_fact(spark, data_dir, "customer_city"), coordinates
    )


_PLAIN = (
    r"trim(regexp_replace(strip_accents(lower({}.customer_city)), '\s+', ' ', 'g'))"
)
CITY_SPELLING_VARIANTS_SQL = f"""WITH {sql.FACT}
SELECT f.customer_city, min(c.customer_city) AS geocoded_city, count(DISTINCT order_id) AS orders
FROM fact f JOIN coordinates c ON {_PLAIN.format("f")} = {_PLAIN.format("c")}
WHERE f.lat IS NULL AND c.lat IS NOT NULL GROUP BY ALL"""


def weather_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed and usable weather API responses per endpoint and HTTP status."""
    return audits.summarize_api_responses(
        ParquetTables(spark, data_dir)["weather_responses"]
    )


WEATHER_CALL_OUTCOMES_SQL = f"""WITH {sql.OBSERVATIONS}, usable_ids AS (
    SELECT response_id FROM observations
    UNION
    SELECT response_id FROM answers
    WHERE endpoint = 'daily' AND json_array_length(body, '$.daily.time') > 0
)
SELECT endpoint, http_status, count(*) AS landed_rows, count(DISTINCT r.response_id) AS responses,
    count(DISTINCT customer_city) AS cities, count(DISTINCT u.response_id) AS usable
FROM weather_responses r LEFT JOIN usable_ids u ON u.response_id = r.response_id GROUP BY ALL"""

"""Star schema queries: dimensions, joins and file exports.

Queries that write output publish a new version in the given folder, so they can be rerun against
the same location. By default they write to a new folder under the shared checkpoint folder.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rainledger.operators import star
from rainledger.operators.fact import FACT_SCHEMA, select_published_columns
from rainledger.operators.ordering import with_global_row_number
from rainledger.plans import export
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact
from rainledger.queries.common_sql import FACT
from rainledger.sources.locale_csv import (
    inspect_locale_csv,
    read_locale_csv,
    write_locale_csv,
)
from rainledger.sources.scratch import materialize, scratch_path
from rainledger.sources.versions import Versions


def _with_order_counts(dimension: DataFrame, keys: DataFrame) -> DataFrame:
    counts = keys.groupBy(*keys.columns).agg(count("*").alias("orders"))
    return dimension.join(counts, keys.columns, "left").fillna({"orders": 0})


def dim_date(
    spark: SparkSession, data_dir: str, calendar: star.Calendar = star.DEFAULT_CALENDAR
) -> DataFrame:
    """Return the date dimension with the number of delivered orders per purchase date."""
    purchase_dates = read_fact(spark, data_dir, "purchase_date").toDF("date")
    return _with_order_counts(
        star.build_date_dimension(spark, calendar), purchase_dates
    )


DIM_DATE_SQL = f"""WITH {sql.DELIVERED}, {sql.CALENDAR}
SELECT *, (SELECT count(*) FROM delivered WHERE purchase_date = date) AS orders FROM calendar"""


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geography dimension, numbered by state and city with nulls last."""
    geography = star.build_geography_dimension(
        read_fact(spark, data_dir, *star.GEOGRAPHY_COLUMNS)
    )
    return with_global_row_number(geography, *star.geography_sort_order())


DIM_GEOGRAPHY_SQL = f"""WITH {FACT}
SELECT *, row_number() OVER (ORDER BY customer_state NULLS LAST, customer_city NULLS LAST)
    AS position
FROM (SELECT DISTINCT customer_city, customer_state, region, lat, lon FROM fact)"""


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category dimension with each category's group, numbered by name."""
    categories = star.build_category_dimension(
        read_fact(spark, data_dir, "main_category")
    )
    return with_global_row_number(categories, "main_category")


DIM_CATEGORY_SQL = f"""WITH {FACT}
SELECT main_category, {sql.CATEGORY_GROUP} AS category_group,
    row_number() OVER (ORDER BY main_category) AS position
FROM (SELECT DISTINCT main_category FROM fact WHERE main_category IS NOT NULL)"""


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather dimension with the number of delivered orders per weather category."""
    weather_categories = read_fact(spark, data_dir, "weather_category")
    return _with_order_counts(star.build_weather_dimension(spark), weather_categories)


DIM_WEATHER_SQL = f"""WITH {FACT}, {sql.WEATHER_DIMENSION}
SELECT *, (SELECT count(*) FROM fact WHERE weather_category = k.weather_category) AS orders
FROM weather_kinds k"""


def star_join(
    spark: SparkSession, data_dir: str, calendar: star.Calendar = star.DEFAULT_CALENDAR
) -> DataFrame:
    """Join the fact table to its four dimensions, giving one wide row per order for reporting."""
    keys = [
        "order_id",
        "purchase_date",
        *star.GEOGRAPHY_KEY,
        "main_category",
        "weather_category",
    ]
    fact = read_fact(spark, data_dir, *keys, "order_revenue", *star.GEOGRAPHY_COLUMNS)
    schema = star.build_star_schema(
        materialize(select_published_columns(fact)), calendar
    )
    pruned_schema = schema._replace(
        fact_orders=schema.fact_orders.select(*keys, "order_revenue")
    )
    return star.join_star(pruned_schema).select(
        *keys,
        "order_revenue",
        *("month_name", "quarter", "week", "year_month"),
        *("region", "lat", "lon"),
        "category_group",
        *star.WEATHER_ATTRIBUTES,
    )


STAR_JOIN_SQL = f"""WITH {FACT}, {sql.CALENDAR}, {sql.WEATHER_DIMENSION}
SELECT order_id, purchase_date, customer_city, customer_state, main_category, weather_category,
    order_revenue::DOUBLE AS order_revenue, month_name, quarter, week, calendar.year_month,
    region, lat, lon, {sql.CATEGORY_GROUP} AS category_group,
    is_precipitation, comfort_score, online_shopping_tendency
FROM fact
LEFT JOIN calendar ON date = purchase_date LEFT JOIN weather_kinds USING (weather_category)"""


def fact_locale_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the fact table as Brazilian-locale CSV and read ten columns back as strings."""
    with Versions(spark, path or scratch_path(spark, "fact-csv")).publishing(
        "fact"
    ) as folder:
        output = (folder / "fact_orders.csv").path
        write_locale_csv(
            select_published_columns(read_fact(spark, data_dir, *FACT_SCHEMA)), output
        )
    exported = read_locale_csv(
        spark, output, dict.fromkeys(FACT_SCHEMA, "string")
    ).select(
        "order_id",
        "purchase_date",
        "customer_city",
        "order_revenue",
        "items_count",
        "is_rainy",
        "season",
        "temp_mean_c",
        "delivery_delay_days",
        "lat",
    )
    return exported.replace("", None)


def _number_text_sql(name: str) -> str:
    text = f"{name}::DOUBLE::VARCHAR"
    fixed_point = (
        rf"regexp_replace({text}::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1')"
    )
    return f"replace(if({text} LIKE '%e%', {fixed_point}, {text}), '.', ',') AS {name}"


FACT_LOCALE_CSV_SQL = f"""WITH {FACT}
SELECT order_id, purchase_date::VARCHAR AS purchase_date,
    nullif(customer_city, '') AS customer_city, {_number_text_sql("order_revenue")},
    items_count::VARCHAR AS items_count, if(is_rainy, 'True', 'False') AS is_rainy, season,
    {_number_text_sql("temp_mean_c")}, delivery_delay_days::VARCHAR AS delivery_delay_days,
    {_number_text_sql("lat")}
FROM fact"""


def run_summary(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write the single-object JSON summary used to validate an export, and read it back."""
    export_dir = export_dir or scratch_path(spark, "summary")
    summary = export.summarize(read_fact(spark, data_dir, *export.SUMMARY_INPUTS))
    with Versions(spark, export_dir).publishing("summary") as folder:
        export.write_json(summary, (folder / "summary.json").path)
    return export.read_summary(spark, folder.path)


# All summary fields except the export timestamp.
RUN_SUMMARY_FIGURES_SQL = f"WITH {FACT} {sql.SUMMARY}"


def star_schema_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema for a BI tool and return metadata on each table's output files."""
    fact = read_fact(spark, data_dir, *FACT_SCHEMA)
    folder = export.export_star(fact, output_dir or scratch_path(spark, "export"))
    table_summaries = [
        inspect_locale_csv(spark, f"{folder}/{name}.csv").select(
            lit(name).alias("table_name"), "*"
        )
        for name in star.Star._fields
    ]
    return reduce(DataFrame.unionByName, table_summaries)


STAR_SCHEMA_EXPORT_SQL = f"""WITH {FACT}
SELECT *, true AS has_bom FROM (VALUES
    ('fact_orders', (SELECT count(*) FROM fact), '{";".join(FACT_SCHEMA)}'),
    ('dim_date', 1096,
        'date;year;month;month_name;quarter;week;day_of_week;is_weekend;season;year_month'),
    ('dim_geography', (SELECT count(DISTINCT (customer_city, customer_state)) FROM fact),
        'customer_city;customer_state;region;lat;lon'),
    ('dim_category', (SELECT count(DISTINCT main_category) FROM fact),
        'main_category;category_group'),
    ('dim_weather', 7, 'weather_category;is_precipitation;comfort_score;online_shopping_tendency')
) exported(table_name, row_count, header_line)"""

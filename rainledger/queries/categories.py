"""Sales by product category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    inline,
    map_from_entries,
    regr_count,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from rainledger.functions.numbers import as_double, correlation, sum_money
from rainledger.measures import categories
from rainledger.queries import common_sql as sql
from rainledger.queries.common import read_fact, build_report
from rainledger.queries.common_sql import FACT, REVENUE


def rain_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total revenue on rainy and dry days for each category."""
    measures = ["rainy_revenue", "dry_revenue", "rain_lift_pct"]
    return build_report(spark, data_dir, measures, by=["main_category"])


RAIN_LIFT_BY_CATEGORY_SQL = f"""WITH {FACT}
SELECT main_category, (sum(order_revenue) FILTER (is_rainy))::DOUBLE AS rainy_revenue,
    (sum(order_revenue) FILTER (NOT is_rainy))::DOUBLE AS dry_revenue,
    {sql.growth("rainy_revenue", "dry_revenue")} AS rain_lift_pct
FROM fact GROUP BY main_category"""


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's revenue by season, across all years."""
    measures = ["total_orders", "total_revenue", "season_share_pct"]
    return build_report(spark, data_dir, measures, by=["main_category", "season"])


CATEGORY_SEASONALITY_SQL = f"""WITH {FACT}
SELECT main_category, season, count(*) AS total_orders, {REVENUE} AS total_revenue,
    {sql.percent(REVENUE, "sum(sum(order_revenue)) OVER (PARTITION BY main_category)")}
        AS season_share_pct
FROM fact GROUP BY main_category, season"""


def top_category_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue category per city and month; ties produce multiple rows."""
    group_cols = ["customer_city", "purchase_year_month"]
    fact = read_fact(spark, data_dir, *group_cols, "main_category", "order_revenue")
    top_categories = categories.top_categories(fact, group_cols)
    return top_categories.withColumnRenamed("purchase_year_month", "year_month")


TOP_CATEGORY_BY_CITY_MONTH_SQL = f"""WITH {FACT}
SELECT customer_city, year_month, main_category, {REVENUE} AS total_revenue
FROM fact GROUP BY customer_city, year_month, main_category
QUALIFY sum(order_revenue) IS NOT DISTINCT FROM
    max(sum(order_revenue)) OVER (PARTITION BY customer_city, year_month)"""


def electronics_rainy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainy-day revenue for the 'electronics' category per state and year."""
    group_cols = ["customer_state", "purchase_year"]
    return build_report(spark, data_dir, ["electronics_rainy_revenue"], group_cols)


ELECTRONICS_RAINY_REVENUE_SQL = f"""WITH {FACT}
SELECT customer_state, purchase_year,
    (sum(order_revenue) FILTER (is_rainy AND main_category = 'electronics'))::DOUBLE
        AS electronics_rainy_revenue
FROM fact GROUP BY ALL"""


def category_mean_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's unweighted average of per-category mean purchase-day rainfall."""
    fact = read_fact(spark, data_dir, "customer_state", "main_category", "rain_mm")
    return categories.category_mean_rain(fact, by=["customer_state"])


CATEGORY_MEAN_RAIN_SQL = f"""WITH {FACT}
SELECT customer_state, count(rain) AS categories, avg(rain) AS category_mean_rain
FROM (SELECT customer_state, main_category, avg(rain_mm) AS rain FROM fact GROUP BY ALL)
GROUP BY ALL"""


def category_rain_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, mean rainfall and the order-level rain/revenue correlation per category."""
    rain = col("rain_mm")
    revenue = col("order_revenue")
    return (
        read_fact(spark, data_dir, "main_category", "rain_mm", "order_revenue")
        .groupBy("main_category")
        .agg(
            as_double(sum_money(revenue)).alias("total_revenue"),
            avg(rain).alias("mean_rain_mm"),
            regr_count(rain, revenue).alias("pairs"),
            correlation(rain, as_double(revenue)).alias("rain_revenue_corr"),
        )
    )


CATEGORY_RAIN_SCATTER_SQL = f"""WITH {FACT}
SELECT main_category, {REVENUE} AS total_revenue, avg(rain_mm) AS mean_rain_mm,
    count(rain_mm + order_revenue) AS pairs,
    nullif(corr(rain_mm, order_revenue), 'NaN') AS rain_revenue_corr
FROM fact GROUP BY ALL"""


def category_group_by_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar quarter, category group and online shopping tendency."""
    measures = ["total_orders", "total_revenue", "avg_ticket", "avg_comfort_score"]
    group_cols = ["year", "quarter", "category_group", "online_shopping_tendency"]
    return build_report(spark, data_dir, measures, group_cols)


CATEGORY_GROUP_BY_TENDENCY_SQL = f"""WITH {FACT}, {sql.CALENDAR}, {sql.WEATHER_DIMENSION}
SELECT year, quarter, {sql.CATEGORY_GROUP} AS category_group, online_shopping_tendency,
    count(*) AS total_orders, {REVENUE} AS total_revenue, avg(ticket_medio) AS avg_ticket,
    avg(comfort_score) AS avg_comfort_score
FROM fact
LEFT JOIN calendar ON date = purchase_date LEFT JOIN weather_kinds USING (weather_category)
GROUP BY ALL"""


def category_shift_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order lift per weather and product category, stratified by city and month.

    Under the null hypothesis that weather has no effect, the order count of a (weather, category)
    pair within a city and month is hypergeometric. Each region's observed count is compared with
    the means and variances summed over its strata.
    """
    stratum_cols = ["region", "customer_city", "purchase_year", "purchase_month"]
    category_cols = ["weather_category", "main_category"]
    orders = read_fact(spark, data_dir, *stratum_cols, *category_cols).dropna(
        subset=category_cols
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    weather_total = F.sum("count").over(
        Window.partitionBy(*stratum_cols, "weather_category")
    )
    # Windows run over one row per pair, and a stratum's few weather categories fit in an array.
    contingency_table = (
        orders.groupBy(*stratum_cols, *category_cols)
        .count()
        .withColumn("total", F.sum("count").over(stratum_window).cast("double"))
        .withColumn(
            "kind", struct("weather_category", weather_total.alias("in_weather"))
        )
        .withColumn("kinds", sort_array(collect_set("kind").over(stratum_window)))
        .groupBy(*stratum_cols, "main_category", "total", "kinds")
        .agg(
            F.sum("count").alias("in_category"),
            map_from_entries(collect_list(struct("weather_category", "count"))).alias(
                "seen"
            ),
        )
        .select("*", inline("kinds"))
    )
    total, weather_total, category_total = map(
        col, ("total", "in_weather", "in_category")
    )
    expected_count = weather_total / total * category_total
    variance_factor = try_divide(
        (total - weather_total) * (total - category_total), total * (total - 1)
    )
    return (
        contingency_table.groupBy("region", *category_cols)
        .agg(
            F.sum(zeroifnull(try_element_at("seen", "weather_category"))).alias(
                "orders"
            ),
            F.sum(expected_count).alias("expected_orders"),
            sqrt(F.sum(expected_count * zeroifnull(variance_factor))).alias(
                "expected_sd"
            ),
        )
        .withColumn("lift", col("orders") / col("expected_orders"))
    )


CATEGORY_SHIFT_BY_WEATHER_SQL = f"""WITH {FACT}, used AS (
    SELECT region, (customer_city, purchase_year, purchase_month) AS stratum, weather_category,
        main_category, count(*) OVER (PARTITION BY region, stratum)::DOUBLE AS total
    FROM fact WHERE weather_category IS NOT NULL AND main_category IS NOT NULL
), pairs AS (
    SELECT * FROM (SELECT * EXCLUDE (main_category), count(*) AS n FROM used GROUP BY ALL)
    NATURAL JOIN (SELECT * EXCLUDE (weather_category), count(*) AS k FROM used GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT *, count(*) AS seen FROM used GROUP BY ALL)
)
SELECT region, weather_category, main_category, sum(coalesce(seen, 0))::BIGINT AS orders,
    sum(n * k / total) AS expected_orders,
    sqrt(sum(if(total = 1, 0, n * k * (total - n) * (total - k) / (total * total * (total - 1)))))
        AS expected_sd,
    orders / expected_orders AS lift
FROM pairs GROUP BY ALL"""

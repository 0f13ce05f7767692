"""Build the star schema's four dimensions and join them to the fact table."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, month

from rainledger.functions import dates
from rainledger.functions.commerce import category_group
from rainledger.operators.joins import HotKeyEstimator, lookup_join
from rainledger.sources.scratch import materialize


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the date dimension and the period measures."""

    start: date = date(2016, 1, 1)
    end: date = date(2018, 12, 31)

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"The calendar ends on {self.end}, before its start on {self.start}"
            )

    def contains(self, day: Column) -> Column:
        return day.between(self.start.isoformat(), self.end.isoformat())

    def days(self, spark: SparkSession) -> DataFrame:
        offsets = spark.range(0, (self.end - self.start).days + 1, numPartitions=1)
        return offsets.selectExpr(f"date_add(date '{self.start}', int(id)) as date")


DEFAULT_CALENDAR = Calendar()

DATE_ATTRIBUTES = {
    "year": dates.year,
    "month": dates.month,
    "month_name": dates.month_name,
    "quarter": dates.quarter,
    "week": dates.iso_week,
    "day_of_week": dates.day_name,
    "is_weekend": dates.is_weekend,
    "season": lambda day: dates.season(month(day)),
    "year_month": dates.year_month,
}

GEOGRAPHY_KEY = ("customer_city", "customer_state")
GEOGRAPHY_COLUMNS = (*GEOGRAPHY_KEY, "region", "lat", "lon")

# Weather dimension attributes per category: precipitation flag, comfort score from 1 to 5,
# and expected tendency to shop online.
WEATHER_ATTRIBUTES = ("is_precipitation", "comfort_score", "online_shopping_tendency")
WEATHER_CATEGORY_ATTRIBUTES = {
    "Céu limpo": (False, 5, "Neutra"),
    "Agradável": (False, 4, "Neutra"),
    "Chuva leve": (True, 3, "Alta"),
    "Chuva intensa": (True, 2, "Alta"),
    "Quente": (False, 3, "Neutra"),
    "Calor extremo": (False, 2, "Alta"),
    "Frio": (False, 3, "Alta"),
}


class Star(NamedTuple):
    fact_orders: DataFrame
    dim_date: DataFrame
    dim_geography: DataFrame
    dim_category: DataFrame
    dim_weather: DataFrame

    def in_display_order(self) -> "Star":
        """Return a copy with geography sorted by state and city, and categories by name."""
        return self._replace(
            dim_geography=self.dim_geography.orderBy(*geography_sort_order()),
            dim_category=self.dim_category.orderBy("main_category"),
        )

    def register_views(self) -> None:
        """Register each of the five tables as a temporary view under its field name."""
        for name, table in self._asdict().items():
            table.createOrReplaceTempView(name)


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per day. ``week`` is the ISO week, while ``year`` is the calendar year."""
    return calendar.days(spark).withColumns(
        {name: attribute(col("date")) for name, attribute in DATE_ATTRIBUTES.items()}
    )


def build_geography_dimension(fact: DataFrame) -> DataFrame:
    """Return one row per city and state that has orders, including those with null keys."""
    return fact.select(*GEOGRAPHY_COLUMNS).distinct()


def geography_sort_order() -> list[Column]:
    return [asc_nulls_last("customer_state"), asc_nulls_last("customer_city")]


def build_category_dimension(fact: DataFrame) -> DataFrame:
    """Return one row per non-null main category, with its category group."""
    categories = fact.select("main_category").dropna().distinct()
    return categories.withColumn("category_group", category_group(col("main_category")))


def build_weather_dimension(spark: SparkSession) -> DataFrame:
    values_sql = ", ".join(
        f"('{category}', {is_precipitation}, {comfort_score}L, '{tendency}')"
        for category, (
            is_precipitation,
            comfort_score,
            tendency,
        ) in WEATHER_CATEGORY_ATTRIBUTES.items()
    )
    categories = spark.sql(f"select inline(array({values_sql}))")
    return categories.toDF("weather_category", *WEATHER_ATTRIBUTES)


def build_star_schema(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> Star:
    """Build the star schema. Two dimensions are derived from ``fact``, so pass a materialized table."""
    spark = fact.sparkSession
    return Star(
        fact_orders=fact,
        dim_date=build_date_dimension(spark, calendar),
        dim_geography=build_geography_dimension(fact),
        dim_category=build_category_dimension(fact),
        dim_weather=build_weather_dimension(spark),
    )


def attach_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add purchase date attributes, null outside the calendar. Its range bounds the broadcast size."""
    date_lookup = dim_date.withColumn("purchase_date", col("date"))
    date_lookup = _drop_overlapping_columns(date_lookup, fact, ("purchase_date",))
    return fact.join(broadcast(date_lookup), "purchase_date", "left")


def attach_weather_attributes(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Add the attributes of each order's weather category from the seven-row weather dimension."""
    weather_lookup = _drop_overlapping_columns(dim_weather, fact, ("weather_category",))
    return fact.join(broadcast(weather_lookup), "weather_category", "left")


def join_star(star: Star) -> DataFrame:
    """Denormalize the star schema to one row per order. Fact columns take precedence on name conflicts.

    Geography is joined on both city and state: joining on city alone would duplicate orders when
    the name exists in two states. The two dimensions derived from the fact table are materialized
    first, so the broadcast decision uses their own size rather than the fact table's.
    """
    fact = star.fact_orders
    geography = materialize(
        _drop_overlapping_columns(star.dim_geography, fact, GEOGRAPHY_KEY)
    )
    categories = materialize(star.dim_category)
    estimator = HotKeyEstimator(fact, GEOGRAPHY_KEY, ["main_category"])
    joined = lookup_join(
        fact, geography, GEOGRAPHY_KEY, ["order_id"], null_safe=True, hot=estimator
    )
    joined = lookup_join(
        joined, categories, ["main_category"], ["order_id"], hot=estimator
    )
    return attach_weather_attributes(
        attach_calendar(joined, star.dim_date), star.dim_weather
    )


def _drop_overlapping_columns(
    dimension: DataFrame, fact: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    return dimension.drop(*(name for name in fact.columns if name not in keys))

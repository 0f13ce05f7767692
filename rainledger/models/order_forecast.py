"""Forecast each city's daily orders from calendar and weather features.

Expected orders = city factor x day factor. The day factor is a Poisson regression, shared by all
cities, on a growth trend, the weekday, Black Friday and the day's weather. It is fitted on
totals per day and weather bin, so its cost does not grow with the number of cities.
"""

from datetime import date
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    trunc,
    try_divide,
)

from rainledger.functions import climate
from rainledger.functions.numbers import zero_if_null
from rainledger.sources.scratch import materialize

FIRST_FORECAST_DAY = date(2018, 7, 1)

# The trend is a power law in the shop's age, assumed to be this many days at its first order.
# Unlike an exponential trend, it can fit steady growth without blowing up when extrapolated.
AGE_AT_FIRST_ORDER = 365
# Prior weight, in orders, that shrinks each city factor towards the typical one. Unseen cities
# use the prior alone.
PRIOR_ORDERS = 0.5
# Ridge (L2) penalty on each standardised coefficient, also in orders.
RIDGE_ORDERS = 5.0


def forecast_orders(
    city_days: DataFrame, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return actual and predicted orders per city-day from ``first_day`` onwards.

    The model is trained on the days before ``first_day``.
    """
    binned_days = materialize(
        city_days.select(
            "customer_city", "weather_date", "orders", *_bin_weather_readings()
        )
    )
    is_training = col("weather_date") < first_day.isoformat()
    training = binned_days.where(is_training)

    day_factor = _fit_day_factor(training, is_training)
    city_totals = materialize(
        training.groupBy("customer_city").agg(
            F.sum("orders").alias("past_orders"), F.sum(day_factor).alias("exposure")
        )
    )
    initial_factor = try_divide(col("past_orders") + PRIOR_ORDERS, col("exposure"))
    prior_factor = city_totals.select(exp(avg(log(initial_factor)))).scalar()
    city_factor = (zero_if_null(col("past_orders")) + PRIOR_ORDERS) / (
        zero_if_null(col("exposure")) + PRIOR_ORDERS / prior_factor
    )
    return (
        binned_days.where(~is_training)
        .join(city_totals, "customer_city", "left")
        .select(
            "customer_city",
            "weather_date",
            col("orders").alias("actual_orders"),
            zero_if_null(city_factor * day_factor).alias("predicted_orders"),
        )
    )


def _bin_weather_readings() -> list[Column]:
    """Clip and bin rain and temperature, imputing neutral values for missing readings."""
    rain = least(greatest("rain_mm", lit(0.0)), lit(60.0))
    temperature = coalesce("temp_mean_c", lit(climate.DEFAULT_TEMPERATURE_C))
    return [
        floor(log2(1 + rain)).alias("wetness"),
        floor(least(greatest(temperature, lit(6.0)), lit(36.0)) / 3).alias("warmth"),
    ]


def _fit_day_factor(training: DataFrame, is_training: Column) -> Column:
    """Fit the day factor on all training days and return it as a column expression.

    A training month without orders is treated as an outage or as pre-launch. An indicator feature
    absorbs its days so they do not bias the trend; the shop is assumed open on forecast days.
    """
    city_sizes = training.groupBy("customer_city").agg(avg("orders").alias("size"))
    cells = materialize(
        training.join(city_sizes.where("size > 0"), "customer_city")
        .groupBy("weather_date", "wetness", "warmth")
        .agg(F.sum("orders").alias("label"), log(F.sum("size")).alias("offset"))
    )
    month = trunc("weather_date", "month")
    order_stats = cells.where("label > 0").agg(
        F.sum("label"), F.min("weather_date"), F.max("weather_date"), collect_set(month)
    )
    total_orders, first_order_date, last_order_date, open_months = order_stats.first()
    if not total_orders:
        return lit(0.0)
    was_closed = is_training & ~month.isin(open_months)
    features = [
        *_build_features(first_order_date, last_order_date),
        was_closed.cast("double"),
    ]
    return _fit_poisson_regression(cells, features, RIDGE_ORDERS / total_orders)


def _fit_poisson_regression(
    cells: DataFrame, features: list[Column], reg_param: float
) -> Column:
    """Fit a Poisson regression and return its rate as an expression over the features."""
    # A constant feature makes MLlib fall back to its approximate, non-deterministic solver.
    has_variance = cells.agg(
        *(F.min(feature) < F.max(feature) for feature in features)
    ).first()
    features = list(compress(features, has_variance))
    if not features:
        return lit(1.0)

    regression = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", regParam=reg_param, tol=1e-4
    )
    feature_vector = array_to_vector(array(*features)).alias("features")
    design = cells.select("label", "offset", feature_vector).persist()
    try:
        model = regression.fit(design)
    finally:
        design.unpersist()
    score = sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return exp(model.intercept + score)


def _build_features(first_order_date: date, last_order_date: date) -> list[Column]:
    # Cap trend extrapolation at the length of the training history.
    max_elapsed_days = 2 * (last_order_date - first_order_date).days
    elapsed_sql = f"least(greatest(datediff(weather_date, date '{first_order_date}'), 0), {max_elapsed_days})"
    features = [
        f"log({elapsed_sql} + {AGE_AT_FIRST_ORDER})",
        *(f"weekday(weather_date) = {weekday}" for weekday in range(1, 7)),
        "month(weather_date) = 11 and weekday(weather_date) = 4"
        " and day(weather_date) between 23 and 29",
        "wetness > 0",
        "wetness",
        "warmth",
        "warmth * warmth",
    ]
    return [expr(f"double({feature})") for feature in features]

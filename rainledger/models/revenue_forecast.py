"""Weekly seasonality and seasonal ARIMA forecasts of daily revenue.

Spark aggregates the orders into one gap-filled series per key, fits the candidate models in
parallel and selects the best. Tasks only hold series, whose length is bounded by the date range.
"""

from datetime import date
from itertools import product

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    explode_outer,
    expr,
    format_string,
    get,
    greatest,
    last,
    least,
    lit,
    min_by,
    pandas_udf,
    posexplode,
    sequence,
    struct,
    weekday,
    when,
)

from rainledger.functions.numbers import as_double, quotient, sum_money, zero_if_null
from rainledger.models import arima
from rainledger.operators.orders import with_date_bounds
from rainledger.sources.scratch import materialize

# Pickle the ARIMA module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(arima)

HORIZON_DAYS = 28
MIN_HISTORY_DAYS = 3 * arima.WEEK
Z_95 = 1.96
SHORT_HISTORY_MODEL = "mean of a short history"

# Orders (p, d, q, P, D, Q) of 0 or 1 that difference at least once, and so need no constant.
CANDIDATE_ARIMA_ORDERS = [
    order for order in product((0, 1), repeat=6) if order[1] or order[4]
]


def daily_revenue(
    fact: DataFrame,
    key: str = "region",
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return ``revenue`` per key and ``day`` from the first sale to the last, filling gaps with 0.

    All dated orders are included unless ``first_day`` or ``last_day`` is set. Set them if the data
    contains sentinel dates such as 1900-01-01, which would add a century of empty days.
    """
    day = col("purchase_date")
    in_date_range = day.between(
        (first_day or date.min).isoformat(), (last_day or date.max).isoformat()
    )
    sales = materialize(
        fact.where(in_date_range)
        .groupBy(key, day.alias("day"))
        .agg(as_double(sum_money(col("order_revenue"))).alias("revenue"))
    )
    bounds = sales.agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"))
    date_spine = with_date_bounds(sales.select(key).distinct(), bounds).select(
        key, explode(sequence("start_date", "end_date")).alias("day")
    )
    return materialize(
        sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(key, "day")
        .agg(zero_if_null(F.sum("revenue")).alias("revenue"))
    )


def weekly_seasonality(daily: DataFrame, key: str = "region") -> DataFrame:
    """Compute seasonality metrics per key and weekday (0 is Monday).

    ``weekday_index`` is the weekday's mean revenue divided by the overall mean.
    ``seasonal_strength`` is the share of the variation around the weekly moving average that the
    weekdays explain.
    """
    rolling_window = Window.partitionBy(key).orderBy("day").rowsBetween(-3, 3)
    key_window = Window.partitionBy(key)
    detrended = daily.withColumn(
        "swing", col("revenue") - avg("revenue").over(rolling_window)
    )
    overall_mean = quotient(
        F.sum(F.sum("revenue")).over(key_window), F.sum(count("*")).over(key_window)
    )
    explained_variation = F.sum(count("*") * avg("swing") ** 2).over(key_window)
    total_variation = F.sum(F.sum(col("swing") ** 2)).over(key_window)
    return detrended.groupBy(key, weekday("day").alias("weekday")).agg(
        quotient(avg("revenue"), overall_mean).alias("weekday_index"),
        quotient(explained_variation, total_variation).alias("seasonal_strength"),
    )


def forecast_revenue(
    daily: DataFrame, key: str = "region", horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the next ``horizon`` days per key, using the candidate model with the lowest AICc.

    Forecasts and their 95% bounds are floored at 0. A series under three weeks long is too short
    for model selection; its forecast is its mean, labelled ``SHORT_HISTORY_MODEL``, without AICc.
    """
    revenue_series = array_sort(collect_list(struct("day", "revenue")))["revenue"]
    arima_orders = expr(
        "array({})".format(
            ", ".join(f"array{order}" for order in CANDIDATE_ARIMA_ORDERS)
        )
    )
    has_enough_history = array_size("series") >= MIN_HISTORY_DAYS
    n_partitions = daily.sparkSession.sparkContext.defaultParallelism
    fits = (
        daily.groupBy(key)
        .agg(F.max("day").alias("last_day"), revenue_series.alias("series"))
        .withColumn("order", explode_outer(when(has_enough_history, arima_orders)))
        .repartition(n_partitions, key, "order")
        .select(
            key,
            "last_day",
            "order",
            _make_forecast_fn(horizon)("series", "order").alias("fit"),
        )
    )
    best_fit = min_by(struct("order", "fit"), struct(F.round("fit.aicc", 6), "order"))
    forecasts = (
        fits.groupBy(key, "last_day")
        .agg(best_fit.alias("best"))
        .select("*", posexplode("best.fit.forecasts").alias("ahead", "expected"))
    )
    margin = Z_95 * get("best.fit.errors", col("ahead"))
    order_terms = (col("best.order")[index] for index in range(6))
    model_name = format_string("ARIMA(%d,%d,%d)(%d,%d,%d)[7]", *order_terms)
    return forecasts.select(
        key,
        date_add("last_day", col("ahead") + 1).alias("forecast_date"),
        _clip_at_zero(col("expected")).alias("forecast_revenue"),
        _clip_at_zero(col("expected") - margin).alias("lower_95"),
        _clip_at_zero(col("expected") + margin).alias("upper_95"),
        when(col("best.order").isNull(), SHORT_HISTORY_MODEL)
        .otherwise(model_name)
        .alias("model"),
        col("best.fit.aicc").alias("aicc"),
    )


def backtest_forecast(
    daily: DataFrame, key: str = "region", horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute forecast errors per key, holding out the last ``horizon`` days.

    ``naive_mae`` is the mean absolute error of a seasonal naive baseline that repeats the last
    training week. A series no longer than the horizon is scored on all its ``days`` but the first.
    """
    key_window = Window.partitionBy(key)
    holdout_days = least(lit(horizon), count("*").over(key_window) - 1)
    days_ahead = datediff("day", F.max("day").over(key_window)) + holdout_days
    weekday_window = Window.partitionBy(key, weekday("day")).orderBy("day")
    training_revenue = when(col("ahead") <= 0, col("revenue"))
    actuals = daily.withColumn("ahead", days_ahead).withColumn(
        "naive", last(training_revenue, ignorenulls=True).over(weekday_window)
    )
    forecasts = forecast_revenue(actuals.where("ahead <= 0"), key, horizon).alias(
        "forecasts"
    )
    join_condition = [
        col(f"forecasts.{key}").eqNullSafe(col(f"days.{key}")),
        col("forecast_date") == col("day"),
    ]
    return (
        forecasts.join(actuals.alias("days"), join_condition)
        .groupBy(f"forecasts.{key}", "model")
        .agg(
            count("*").alias("days"),
            avg("revenue").alias("mean_revenue"),
            expr("avg(abs(forecast_revenue - revenue)) as forecast_mae"),
            expr("avg(abs(naive - revenue)) as naive_mae"),
            expr(
                "100 * avg(int(revenue between lower_95 and upper_95)) as covered_pct"
            ),
        )
    )


def _make_forecast_fn(horizon: int):
    @pandas_udf("aicc double, forecasts array<double>, errors array<double>")
    def fit(series: pd.Series, arima_orders: pd.Series) -> pd.DataFrame:
        rows = [
            arima.fit_and_forecast(*candidate, horizon)
            for candidate in zip(series, arima_orders)
        ]
        return pd.DataFrame(rows, columns=["aicc", "forecasts", "errors"])

    return fit


def _clip_at_zero(revenue: Column) -> Column:
    return greatest(revenue, lit(0.0))

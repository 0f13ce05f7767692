"""Test the models using reference fits, degenerate inputs and holdout data."""

import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rainledger.models import arima, revenue_forecast
from rainledger.models.demand import demand_factors
from rainledger.models.late_odds import late_delivery_odds
from rainledger.models.order_forecast import FIRST_FORECAST_DAY, forecast_orders
from rainledger.queries import effects
from rainledger.queries.common import read_fact
from rainledger.queries.common_sql import FACT
from tests.builders import make_df, collect_rows, write_tables
from tests.comparison import run_sql

MILD = "Agradável"
CITY_DAYS_SQL = f"""WITH {FACT}
SELECT *, (SELECT count(*) FROM fact
    WHERE customer_city = w.customer_city AND purchase_date = weather_date) AS orders
FROM weather w"""


def compute_late_delivery_odds(spark, rows):
    orders_df = make_df(
        spark, {"rain_mm": "double", "temp_mean_c": "double", "late": "bigint"}, rows
    )
    labelled_df = orders_df.selectExpr(
        "*", "late as delivery_delay_days", "late > 0 as is_late"
    )
    return [odds for _, odds, _ in collect_rows(late_delivery_odds(labelled_df))]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_late_delivery_odds_match_row_level_logistic_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {FACT} SELECT 1, rain_mm, temp_mean_c, is_late FROM fact
        WHERE rain_mm + temp_mean_c + delivery_delay_days IS NOT NULL"""
    data = run_sql(sql, data_dir).to_pandas().to_numpy(float)
    x = data[:, :3]
    y = data[:, 3]
    weights = np.zeros(3)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * probs * (1 - probs)) @ x, x.T @ (y - probs))

    terms, odds, sample_sizes = zip(
        *collect_rows(effects.late_delivery_odds(spark, data_dir))
    )
    assert terms == ("intercept", "rain_mm", "temp_mean_c") and set(sample_sizes) == {
        len(data)
    }
    assert odds == pytest.approx(np.exp(weights), rel=1e-8)


def test_late_delivery_odds_match_observed_odds_for_saturated_model(spark):
    label_counts = {(0, 0): (1, 4), (1, 0): (1, 2), (0, 1): (3, 4)}
    rows = [
        (*x, y)
        for x, (late, on_time) in label_counts.items()
        for y in [1] * late + [0] * on_time
    ]
    assert compute_late_delivery_odds(
        spark, [*rows, (None, 5, 1), (5, 5, None)]
    ) == pytest.approx([0.25, 2, 3])


@pytest.mark.parametrize("rain, is_late", [(1e7, 1), (1e9, 1), (1e9, 0)])
def test_late_delivery_odds_stay_finite_with_extreme_outlier(spark, rain, is_late):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [np.ones(3000), rng.exponential(5, 3000), rng.normal(22, 4, 3000)]
    )
    y = rng.random(3000) < 1 / (1 + np.exp(-x @ [-2, 0.1, 0.02]))
    # A late outlier fits perfectly and has no effect; an on-time one zeroes the rain coefficient.
    free_indices = [0, 1, 2] if is_late else [0, 2]
    weights = np.zeros(3)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        z = x[:, free_indices]
        weights[free_indices] += np.linalg.solve(
            (z.T * probs * (1 - probs)) @ z, z.T @ (y - probs)
        )
    rows = [*zip(x[:, 1], x[:, 2], map(int, y)), (rain, 20, is_late)]
    assert compute_late_delivery_odds(spark, rows) == pytest.approx(
        np.exp(weights), rel=1e-6
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(0, 1, 0), (1, 5, 0), (2, 3, 0)], id="one label"),
        pytest.param([(0, t, t % 2) for t in range(6)], id="constant rain"),
        pytest.param([(r / 10, 0.3 * r + 7, r % 2) for r in range(6)], id="collinear"),
        pytest.param([(r, r * r % 5, int(r > 3)) for r in range(8)], id="separated"),
        pytest.param(
            [(9, 3, 1), *((0, t, t % 2) for t in range(400))], id="partly separated"
        ),
        pytest.param(
            [(math.inf, 3, 1), *((t % 3, t, t % 2) for t in range(9))], id="infinite"
        ),
    ],
)
def test_late_delivery_odds_are_null_without_unique_finite_mle(spark, rows):
    assert compute_late_delivery_odds(spark, rows) == [None] * 3


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_demand_factors_match_iterative_proportional_fitting(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_pdf = run_sql(CITY_DAYS_SQL, data_dir).to_pandas()
    margins = [
        daily_pdf.customer_city,
        daily_pdf.weather_date.astype(str).str[:7],
        daily_pdf.weather_category,
    ]
    codes, levels = zip(*map(pd.factorize, margins))
    expected = np.ones(len(daily_pdf))
    factors = np.ones(len(levels[2]))
    for _ in range(3000):
        for code in codes:
            fitted = np.maximum(np.bincount(code, expected), 1e-300)
            scale = np.bincount(code, daily_pdf.orders) / fitted
            expected *= scale[code]
        factors *= scale

    result = {
        row[0]: row[3]
        for row in collect_rows(effects.weather_demand_factors(spark, data_dir))
    }
    relative_factors = factors / factors[levels[2].get_loc(MILD)]
    assert result == pytest.approx(dict(zip(levels[2], relative_factors)), rel=1e-7)


@pytest.mark.parametrize(
    "cells, expected",
    [
        pytest.param([("a", 1, MILD, 2), ("a", 1, "Frio", 6)], (1, 3), id="one city"),
        pytest.param(
            [("a", 1, MILD, 1), ("a", 1, "Frio", 10**6)], (1, 10**6), id="far apart"
        ),
        pytest.param([("a", 1, MILD, 2), ("a", 1, "Frio", 0)], (1, 0), id="no orders"),
        pytest.param(
            [("a", 1, MILD, 0), ("a", 1, "Frio", 6)], (None, None), id="no baseline"
        ),
        pytest.param(
            [("a", 1, MILD, 2), ("a", 2, "Frio", 6)], (1, None), id="its own month"
        ),
        pytest.param(
            [("a", 1, MILD, 2), ("b", 1, "Frio", 6)], (1, None), id="its own city"
        ),
        pytest.param(
            [("a", 1, MILD, 2), ("b", 1, MILD, 0), ("b", 1, "Frio", 6)],
            (1, None),
            id="unbounded",
        ),
        pytest.param(
            [
                ("a", 1, MILD, 2),
                ("a", 1, "Frio", 6),
                ("b", 1, MILD, 0),
                ("b", 2, MILD, 5),
            ],
            (1, 3),
            id="only a month unbounded",
        ),
    ],
)
def test_demand_factors_are_null_unless_identifiable(spark, cells, expected):
    schema = {
        "customer_city": "string",
        "weather_date": "date",
        "weather_category": "string",
        "orders": "bigint",
    }
    rows = [
        (city, date(2018, month, n + 1), *rest)
        for n, (city, month, *rest) in enumerate(cells)
    ]
    factors = [
        row[3]
        for row in sorted(collect_rows(demand_factors(make_df(spark, schema, rows))))
    ]
    assert factors == pytest.approx(list(expected))


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_order_forecast_beats_city_mean_baseline_on_holdout(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_pdf = run_sql(CITY_DAYS_SQL, data_dir).to_pandas()
    is_train = daily_pdf.weather_date < FIRST_FORECAST_DAY
    forecast_pdf = (
        effects.sales_forecast_by_weather(spark, data_dir).toArrow().to_pandas()
    )
    holdout_pdf = daily_pdf[~is_train].merge(forecast_pdf, how="outer", validate="1:1")
    baseline = holdout_pdf.customer_city.map(
        daily_pdf[is_train].groupby("customer_city").orders.mean()
    ).fillna(0)

    assert holdout_pdf.actual_orders.equals(holdout_pdf.orders)
    squared_error = ((holdout_pdf.predicted_orders - holdout_pdf.orders) ** 2).sum()
    assert squared_error < 0.9 * ((baseline - holdout_pdf.orders) ** 2).sum()


def test_order_forecast_uses_weather_without_target_leakage(spark):
    schema = {
        "customer_city": "string",
        "weather_date": "date",
        "rain_mm": "double",
        "temp_mean_c": "double",
        "orders": "bigint",
    }
    monday = FIRST_FORECAST_DAY + timedelta(1)
    dry, wet = (0, 20, 5), (20, 20, 10)
    train_rows = [
        ("a", monday - timedelta(n), *(wet if n % 3 == 2 else dry))
        for n in range(2, 200)
    ]
    holdout_rows = [
        ("a", monday, 20, 20, 0),
        ("a", monday + timedelta(7), 0, 20, 0),
        ("a", monday + timedelta(14), None, None, 0),
        ("a", date(9999, 1, 1), math.inf, -math.inf, 0),
        ("unseen", monday, -5, 999, 0),
    ]
    daily_df = make_df(spark, schema, train_rows + holdout_rows)
    inflated_orders = when(col("weather_date") >= FIRST_FORECAST_DAY, 1000).otherwise(
        col("orders")
    )
    predictions, predictions_with_inflated_orders = (
        [row[3] for row in sorted(collect_rows(forecast_orders(df)))]
        for df in (
            daily_df,
            daily_df.withColumn("orders", inflated_orders).repartition(3),
        )
    )
    assert predictions[:2] == pytest.approx([10, 5], rel=0.05)
    assert all(0 <= orders < math.inf for orders in predictions)
    assert predictions_with_inflated_orders == pytest.approx(predictions, rel=1e-6)


def test_order_forecast_is_not_biased_by_months_without_orders(spark):
    schema = {"weather_date": "date", "orders": "bigint"}
    days = (FIRST_FORECAST_DAY + timedelta(n) for n in range(-365, 7))
    daily_df = make_df(
        spark, schema, [(day, 0 if day.month == 5 else 10) for day in days]
    ).selectExpr("*", "'a' as customer_city", "0D as rain_mm", "20D as temp_mean_c")
    assert [row[3] for row in collect_rows(forecast_orders(daily_df))] == pytest.approx(
        [10] * 7, rel=0.03
    )


def test_arima_without_coefficients_is_a_random_walk():
    series = np.cumsum(np.random.default_rng(0).normal(size=200))
    _, forecasts, std_errors = arima.fit_and_forecast(series, (0, 1, 0, 0, 0, 0), 9)
    assert forecasts == pytest.approx([series[-1]] * 9)
    assert std_errors == pytest.approx(std_errors[0] * np.sqrt(np.arange(1, 10)))


def test_arima_recovers_data_generating_process():
    shocks = np.random.default_rng(1).normal(size=3000)
    series = np.zeros(3000)
    for day in range(8, 3000):
        seasonal_diff = (
            0.6 * (series[day - 1] - series[day - 8])
            + shocks[day]
            - 0.8 * shocks[day - 7]
        )
        series[day] = series[day - 7] + seasonal_diff
    _, forecasts, std_errors = arima.fit_and_forecast(
        series[:-1], (1, 0, 0, 0, 1, 1), 2
    )
    assert forecasts[0] == pytest.approx(series[-1] - shocks[-1], abs=0.15)
    assert std_errors == pytest.approx([1, math.hypot(1, 0.6)], rel=0.05)


def test_weekly_seasonality_is_detected_and_forecast(spark):
    weekly_pattern = [70, 70, 70, 70, 140, 70, 0]
    monday = date(2018, 1, 1)
    rows = [
        ("Sul", monday + timedelta(n), weekly_pattern[n % 7])
        for n in range(69)
        if weekly_pattern[n % 7]
    ]
    schema = {"region": "string", "purchase_date": "date", "order_revenue": "double"}
    invalid_date_rows = [
        ("Sul", day, 999) for day in (None, date(1900, 1, 1), date(9999, 12, 31))
    ]
    fact_df = make_df(
        spark, schema, [*rows, *invalid_date_rows, ("Norte", monday, None)]
    )
    daily_df = revenue_forecast.daily_revenue(
        fact_df, first_day=monday, last_day=date(2019, 1, 1)
    )

    forecasts = sorted(
        collect_rows(revenue_forecast.forecast_revenue(daily_df, horizon=7))
    )
    assert [row[1] for row in forecasts] == [
        monday + timedelta(n) for n in range(69, 76)
    ] * 2
    assert [row[2] for row in forecasts] == pytest.approx(
        [0] * 7 + [0, *weekly_pattern[:6]], abs=1e-6
    )
    friday = (
        revenue_forecast.weekly_seasonality(daily_df)
        .where("region = 'Sul' and weekday = 4")
        .first()
    )
    assert (
        friday.weekday_index == pytest.approx(2, rel=0.02)
        and friday.seasonal_strength > 0.95
    )


def write_sales_tables(data_dir, revenue_by_day: dict) -> str:
    orders = [
        (str(day), "c", "delivered", datetime.combine(day, time()))
        for day in revenue_by_day
    ]
    items = [
        (str(day), 1, "p", Decimal(revenue)) for day, revenue in revenue_by_day.items()
    ]
    tables = {
        "shop_orders": orders,
        "order_items": items,
        "shop_customers": [("c", "x", "RS")],
    }
    return write_tables(data_dir, tables)


def test_long_sales_gap_preserves_revenue_and_forecast_tracks_recent_sales(
    spark, tmp_path
):
    before_gap = {date(2016, 1, 1) + timedelta(n): 10 for n in range(200)}
    after_gap = {
        date(2018, 1, 1) + timedelta(n): 500 + 100 * (n % 7) for n in range(147)
    }
    data_dir = write_sales_tables(tmp_path, before_gap | after_gap)
    fact_df = read_fact(spark, data_dir, "region", "purchase_date", "order_revenue")
    total = revenue_forecast.daily_revenue(fact_df).agg(F.sum("revenue")).first()[0]
    assert total == sum((before_gap | after_gap).values())

    forecasts = sorted(
        collect_rows(effects.seasonal_arima_forecast(spark, data_dir, horizon=7))
    )
    assert [row[:2] for row in forecasts] == [
        ("Sul", max(after_gap) + timedelta(n)) for n in range(1, 8)
    ]
    assert [row[2] for row in forecasts] == pytest.approx(
        range(500, 1200, 100), rel=0.02
    )


@pytest.mark.parametrize("days", [1, 20])
def test_short_series_falls_back_to_mean_and_reports_fallback_model(
    spark, tmp_path, days
):
    data_dir = write_sales_tables(
        tmp_path, {date(2018, 1, n + 1): 2 * n + 1 for n in range(days)}
    )
    forecast_df = effects.seasonal_arima_forecast(spark, data_dir)
    result_df = forecast_df.select("forecast_revenue", "model", "aicc")
    assert (
        collect_rows(result_df)
        == [(days, revenue_forecast.SHORT_HISTORY_MODEL, None)] * 28
    )
    scored_days = collect_rows(
        effects.arima_forecast_backtest(spark, data_dir).select("days")
    )
    assert scored_days == ([(days - 1,)] if days > 1 else [])


def test_revenue_forecast_beats_seasonal_naive_baseline_on_holdout(
    spark, large_sample_dir
):
    backtest_pdf = (
        effects.arima_forecast_backtest(spark, large_sample_dir).toArrow().to_pandas()
    )
    assert list(backtest_pdf.days) == [28] * 6
    assert backtest_pdf.forecast_mae.sum() < backtest_pdf.naive_mae.sum()
    assert backtest_pdf.covered_pct.mean() > 85

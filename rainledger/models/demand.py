"""Estimate the multiplicative effect of each weather category on a city's daily orders.

The model is Poisson: expected orders = city factor x month factor x weather factor. There are too
many cities to fit a coefficient for each, but given the other factors each city factor has a
closed form. Tasks therefore profile out the city factors, and the solver only iterates over the
month and weather coefficients.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    transform,
)

from rainledger.functions.climate import MILD
from rainledger.functions.dates import year_month
from rainledger.models.newton import LikelihoodEvaluation, maximise
from rainledger.sources.scratch import materialize, scratch_folder

_RESULT_SCHEMA = (
    "weather_category string, city_days bigint, orders bigint, demand_factor double"
)


def demand_factors(city_days: DataFrame, baseline: str = MILD) -> DataFrame:
    """Return each weather category's city-days, orders and factor relative to ``baseline``.

    A category without orders has factor 0. The factor is null if the baseline has no orders or
    the factor is not identifiable, as when a category is confounded with a month.
    """
    spark = city_days.sparkSession
    # A city has one cell per month and weather category, regardless of its order volume.
    cells = collect_list(struct("month", "weather_category", "days", "orders"))
    per_city = (
        city_days.groupBy(
            "customer_city",
            year_month(col("weather_date")).alias("month"),
            "weather_category",
        )
        .agg(count("*").alias("days"), F.sum("orders").alias("orders"))
        .groupBy("customer_city")
        .agg(F.sum("orders").alias("city_orders"), cells.alias("cells"))
    )
    with scratch_folder(spark, "demand") as scratch:
        cities = materialize(per_city, (scratch / "cities").path)
        category_days, category_orders, month_orders = _marginal_totals(cities)
        factors = {}
        if category_orders[baseline]:
            factors = _relative_factors(cities, month_orders, category_orders, baseline)

    categories = sorted(category_days)
    result = pa.table(
        {
            "weather_category": pa.array(categories, pa.string()),
            "city_days": pa.array(
                [category_days[name] for name in categories], pa.int64()
            ),
            "orders": pa.array(
                [category_orders[name] for name in categories], pa.int64()
            ),
            "demand_factor": pa.array(
                [factors.get(name) for name in categories], pa.float64()
            ),
        }
    )
    return spark.createDataFrame(result, _RESULT_SCHEMA)


def _marginal_totals(cities: DataFrame) -> tuple[Counter, Counter, Counter]:
    """Return days per category, orders per category and orders per month."""
    category_days = Counter()
    category_orders = Counter()
    month_orders = Counter()
    grouped = cities.select(inline("cells")).groupBy("month", "weather_category")
    for month, category, cell_days, cell_orders in grouped.sum(
        "days", "orders"
    ).collect():
        category_days[category] += cell_days
        category_orders[category] += cell_orders
        month_orders[month] += cell_orders
    return category_days, category_orders, month_orders


def _relative_factors(
    cities: DataFrame, month_orders: Counter, category_orders: Counter, baseline: str
) -> dict[str, float | None]:
    # A city, month or category without orders has factor 0, so the fit excludes its cells.
    level_orders = month_orders + category_orders
    levels = sorted(level_orders)
    observed = np.array([level_orders[level] for level in levels], dtype=float)

    def encode_levels(cell):
        return struct(
            (array_position(lit(levels), cell.month) - 1).alias("month"),
            (array_position(lit(levels), cell.weather_category) - 1).alias("category"),
            cell.days.alias("days"),
        )

    active_cells = F.filter(
        transform("cells", encode_levels), lambda c: (c.month >= 0) & (c.category >= 0)
    )
    design = (
        cities.where("city_orders > 0")
        .select("city_orders", active_cells.alias("cells"))
        .persist()
    )
    try:
        fit = maximise(
            lambda coefs: _evaluate_profile_likelihood(design, observed, coefs),
            np.zeros(len(levels)),
            observed,
        )
    finally:
        design.unpersist()

    def compute_factor(category: str) -> float | None:
        if category not in levels:
            return 0.0
        contrast = np.array(
            [(level == category) - (level == baseline) for level in levels]
        )
        return (
            float(np.exp(contrast @ fit.coefficients))
            if fit.determines(contrast)
            else None
        )

    return {category: compute_factor(category) for category in category_orders}


def _evaluate_profile_likelihood(
    design: DataFrame, observed: np.ndarray, log_factors: np.ndarray
) -> LikelihoodEvaluation:
    """Evaluate the log-likelihood and its derivatives in one pass, profiling out city factors."""
    n_levels = len(log_factors)

    def aggregate_partition(batches):
        sums = np.zeros(1 + n_levels + n_levels * n_levels)
        for batch in batches:
            orders, cells = batch["city_orders"].to_numpy(), batch["cells"]
            city_idx = np.repeat(
                np.arange(len(orders)), cells.value_lengths().to_numpy()
            )
            month_idx, category_idx, days = (
                field.to_numpy() for field in cells.flatten().flatten()
            )

            weight = days * np.exp(log_factors[month_idx] + log_factors[category_idx])
            city_weight = np.bincount(city_idx, weight)
            expected = weight * (orders / city_weight)[city_idx]

            by_city = np.zeros((len(orders), n_levels))
            np.add.at(by_city, (city_idx, month_idx), expected)
            np.add.at(by_city, (city_idx, category_idx), expected)
            cross_terms = np.zeros((n_levels, n_levels))
            np.add.at(cross_terms, (month_idx, category_idx), expected)
            by_level = by_city.sum(axis=0)
            information = (
                np.diag(by_level)
                + cross_terms
                + cross_terms.T
                - (by_city.T / orders) @ by_city
            )
            sums += np.concatenate(
                [[orders @ np.log(city_weight)], by_level, information.ravel()]
            )
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums})

    totals = (
        design.mapInArrow(aggregate_partition, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(totals.collect())])
    return LikelihoodEvaluation(
        log_likelihood=observed @ log_factors - sums[0],
        gradient=observed - sums[1 : 1 + n_levels],
        information=sums[1 + n_levels :].reshape(n_levels, n_levels),
    )

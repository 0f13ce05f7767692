"""Logistic regression of late delivery on the weather of the purchase day."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from rainledger.models.newton import LikelihoodEvaluation, find_maximum
from rainledger.models.separation import are_separable
from rainledger.sources.scratch import materialize

PREDICTORS = ("rain_mm", "temp_mean_c")
INPUT_COLUMNS = (*PREDICTORS, "delivery_delay_days", "is_late")
# Wider predictor ranges are treated as infinite, since squaring them can overflow a double.
MAX_RANGE = 1e150


def late_delivery_odds(orders: DataFrame) -> DataFrame:
    """Estimate baseline late-delivery odds and odds ratios per mm of rain and per degree Celsius.

    The fit is unpenalised and uses every order with both readings and a known delay. All odds
    are null if there is no unique finite maximum, as when the weather separates late orders
    from on-time ones. Orders are pre-aggregated by predictor values before fitting.
    """
    cells = materialize(
        orders.dropna(subset=list(INPUT_COLUMNS))
        .groupBy(*PREDICTORS)
        .agg(count("*").alias("orders"), count_if("is_late").alias("late"))
    )
    log_odds = _fit(cells)
    terms = [
        struct(
            lit(term).alias("term"),
            exp(lit(None if log_odds is None else float(log_odds[index]))).alias(
                "odds_ratio"
            ),
        )
        for index, term in enumerate(("intercept", *PREDICTORS))
    ]
    sample_size = cells.selectExpr("coalesce(sum(orders), 0) as training_orders")
    return sample_size.select(inline(array(*terms)), "training_orders")


def _fit(cells: DataFrame) -> np.ndarray | None:
    stats = cells.agg(
        F.sum("orders").alias("orders"),
        F.sum("late").alias("late"),
        array(*(percentile_approx(name, 0.5) for name in PREDICTORS)).alias("centres"),
        array(*(F.max(name) - F.min(name) for name in PREDICTORS)).alias("ranges"),
    ).first()
    has_both_labels = stats.orders and 0 < stats.late < stats.orders
    if not has_both_labels or not all(0 < span < MAX_RANGE for span in stats.ranges):
        return None
    labels = expr(
        "array_compact(array(if(late > 0, 1, null), if(late < orders, -1, null)))"
    )
    if are_separable(cells.select(*PREDICTORS, explode(labels)).toDF("x", "y", "side")):
        return None

    # Centre on the median, not the mean, so an extreme outlier cannot cause precision loss in
    # the typical readings.
    centred = cells.select(
        "orders",
        "late",
        lit(1.0).alias("intercept"),
        *(
            ((col(name) - centre) / span).alias(name)
            for name, centre, span in zip(PREDICTORS, stats.centres, stats.ranges)
        ),
    )
    initial_coefs = np.zeros(1 + len(PREDICTORS))
    initial_coefs[0] = math.log(stats.late / (stats.orders - stats.late))
    intercept, *scaled_slopes = find_maximum(
        lambda coefs: _evaluate_likelihood(centred, coefs), initial_coefs
    )
    slopes = np.divide(scaled_slopes, stats.ranges)
    return np.array([intercept - slopes @ stats.centres, *slopes])


def _evaluate_likelihood(cells: DataFrame, coefs: np.ndarray) -> LikelihoodEvaluation:
    terms = ("intercept", *PREDICTORS)
    logit_sql = " + ".join(
        f"{float(weight)!r}D * {term}" for weight, term in zip(coefs, terms)
    )
    # Log-probabilities of late and on-time delivery, numerically stable as either probability
    # approaches 1.
    fitted = cells.withColumn("score", expr(logit_sql)).selectExpr(
        "*",
        "least(score, 0) - log1p(exp(-abs(score))) as if_late",
        "least(-score, 0) - log1p(exp(-abs(score))) as if_on_time",
    )
    log_likelihood, *sums = fitted.selectExpr(
        "sum(late * if_late + (orders - late) * if_on_time)",
        *(
            f"sum((late * exp(if_on_time) - (orders - late) * exp(if_late)) * {t})"
            for t in terms
        ),
        *(
            f"sum(orders * exp(if_late + if_on_time) * {row_term} * {col_term})"
            for row_term, col_term in combinations_with_replacement(terms, 2)
        ),
    ).first()

    information = np.empty((len(terms), len(terms)))
    upper_indices = np.triu_indices(len(terms))
    information[upper_indices] = information.T[upper_indices] = sums[len(terms) :]
    return LikelihoodEvaluation(
        log_likelihood, np.array(sums[: len(terms)]), information
    )

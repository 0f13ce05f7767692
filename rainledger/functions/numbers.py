"""Arithmetic with consistent null handling, regardless of the session's ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lit,
    nanvl,
    rint,
    stddev_pop,
    try_divide,
    when,
)

# Money is summed as a decimal, so totals are exact and do not depend on partitioning.
MONEY_TOTAL_TYPE = "decimal(28,2)"


def as_double(value: Column) -> Column:
    return value.cast("double")


def zero_if_null(value: Column) -> Column:
    return coalesce(value, lit(0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any threshold."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def integer_or_null(value: Column) -> Column:
    """Cast a double to bigint, or return null if it has a fractional part."""
    return when(value == rint(value), value.try_cast("long"))


def sum_money(amount: Column) -> Column:
    """Aggregate amounts into an exact decimal sum; null if there are no non-null amounts."""
    return F.sum(amount.cast(MONEY_TOTAL_TYPE))


def quotient(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is zero or null."""
    return try_divide(as_double(numerator), as_double(denominator))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 when the denominator is zero or null."""
    return when(denominator != 0, quotient(numerator, denominator)).otherwise(0.0)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 when ``whole`` is zero or null."""
    return ratio(part, whole) * 100


def growth_pct(value: Column, base: Column) -> Column:
    """Return percent change from ``base``, or 0 if it is zero or null. A null value counts as 0."""
    return percent(zero_if_null(value) - base, base)


def round_half_even(value: Column, decimals: int) -> Column:
    scale = 10.0**decimals
    return rint(value * scale) / scale


def correlation(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs into Pearson's r; null when either column is constant."""
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    stddev_product = stddev_pop(paired_x) * stddev_pop(paired_y)
    return when(both_vary, nan_to_null(try_divide(covar_pop(x, y), stddev_product)))

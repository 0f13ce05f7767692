"""Build column expressions from small label mappings."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_element_at, when


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first label whose condition is true, treating null conditions as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_by_key(
    value: Column, labels: Mapping[int | str, str], default: str
) -> Column:
    """Look up the label for ``value`` in a map literal that Spark constant-folds."""
    entries = ", ".join(f"{key!r}, {label!r}" for key, label in labels.items())
    return coalesce(try_element_at(expr(f"map({entries})"), value), lit(default))


def label_by_members(
    value: Column, members: Mapping[str, Collection], default: str
) -> Column:
    """Return the label whose members include ``value``."""
    labels = {member: label for label, group in members.items() for member in group}
    return label_by_key(value, labels, default)


def label_by_range(
    value: Column, ranges: Mapping[str, tuple[float, float]], default: str | None = None
) -> Column:
    """Return the label whose half-open range [low, high) contains ``value``."""
    conditions = {
        label: (value >= low) & (value < high) for label, (low, high) in ranges.items()
    }
    return first_match(conditions, default)

"""Named queries. Each takes a session and a directory of Parquet tables and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rainledger.queries import (
    categories,
    dashboard,
    delivery,
    effects,
    enrichment,
    growth,
    hourly,
    per_order,
    quality,
    sales,
    star,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sales,
    categories,
    delivery,
    growth,
    dashboard,
    effects,
    per_order,
    star,
    enrichment,
    hourly,
    quality,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

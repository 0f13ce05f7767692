"""Row-level feature columns derived from each order's values."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from rainledger.functions import climate, commerce, dates, places


class Feature(NamedTuple):
    """A derived column. Inputs may be other features; optional inputs are passed if present."""

    derive: Callable[..., Column]
    inputs: tuple[str, ...]
    optional: tuple[str, ...] = ()


_PURCHASE_TIMESTAMP_INPUTS = ("order_purchase_timestamp",)

FEATURES = {
    "purchase_date": Feature(to_date, _PURCHASE_TIMESTAMP_INPUTS),
    "purchase_year": Feature(dates.year, ("purchase_date",)),
    "purchase_month": Feature(dates.month, ("purchase_date",)),
    "purchase_year_month": Feature(dates.year_month, ("purchase_date",)),
    "purchase_dow": Feature(dates.day_name, ("purchase_date",)),
    "purchase_hour": Feature(dates.hour, _PURCHASE_TIMESTAMP_INPUTS),
    "is_weekend": Feature(dates.is_weekend, ("purchase_date",)),
    "season": Feature(dates.season, ("purchase_month",)),
    "period_of_day": Feature(dates.period_of_day, ("purchase_hour",)),
    "delivery_delay_days": Feature(
        dates.whole_days_between,
        ("order_delivered_customer_date", "order_estimated_delivery_date"),
    ),
    "is_late": Feature(commerce.is_late, ("delivery_delay_days",)),
    "ticket_medio": Feature(commerce.item_ticket, ("order_revenue", "items_count")),
    "region": Feature(places.region, ("customer_state",)),
    "temp_band": Feature(climate.temperature_band, ("temp_mean_c",)),
    "is_rainy": Feature(climate.is_rainy, ("rain_mm",)),
    "heat_index": Feature(climate.heat_index, ("temp_mean_c",), optional=("humidity",)),
}


def with_features(orders: DataFrame, names: Iterable[str] = FEATURES) -> DataFrame:
    """Add the features in ``names`` that are not already present, in a single projection."""
    existing_columns = set(orders.columns)

    def build_expression(name: str) -> Column:
        if name in existing_columns or name not in FEATURES:
            return col(name)
        derive, inputs, optional = FEATURES[name]
        return derive(
            *map(build_expression, inputs),
            *(col(n) for n in optional if n in existing_columns)
        )

    missing = [
        name for name in names if name in FEATURES and name not in existing_columns
    ]
    return (
        orders.withColumns({name: build_expression(name) for name in missing})
        if missing
        else orders
    )


def resolve_source_columns(names: Iterable[str]) -> set[str]:
    """Return the source (non-feature) columns required to compute ``names``."""
    columns = set()
    for name in names:
        columns |= (
            resolve_source_columns(FEATURES[name].inputs)
            if name in FEATURES
            else {name}
        )
    return columns

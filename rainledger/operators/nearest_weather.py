"""Fill in missing daily weather from the nearest city that has it."""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    xxhash64,
)

from rainledger.operators.joins import lookup_join
from rainledger.sources.caches import clean_coordinates
from rainledger.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
MAX_DISTANCE_KM = 100.0
# Target number of candidate cities per grid cell at the initial radius, and the radius growth factor.
LENDERS_PER_CELL, WIDENING = 32, 4

_CITY_DAY = ["customer_city", "purchase_date"]
_READINGS = ("temp_mean_c", "rain_mm", "weather_category")


def attach_nearest_weather(
    orders: DataFrame,
    labelled_days: DataFrame,
    coordinates: DataFrame,
    max_distance_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Add ``weather_city``, ``distance_km`` and that city's readings on the purchase day.

    Only days with a mean temperature are used. The order's own city is preferred, even without
    coordinates, then the nearest city within ``max_distance_km``, with ties broken by lowest name.
    ``orders`` is read more than once, so pass a materialized table.
    """
    weather_days = labelled_days.where("temp_mean_c is not null").select(
        "customer_city", col("weather_date").alias("purchase_date"), *_READINGS
    )
    valid_coordinates = clean_coordinates(coordinates).where(
        "abs(lat) <= 90 and abs(lon) <= 180"
    )
    missing_days = (
        orders.select(*_CITY_DAY)
        .dropna()
        .distinct()
        .join(weather_days, _CITY_DAY, "left_anti")
    )
    unmatched = missing_days.join(valid_coordinates, "customer_city")
    # Deduplicate cities with identical coordinates: only the lowest name can win the tie-break.
    candidates = materialize(
        weather_days.join(valid_coordinates, "customer_city")
        .groupBy(
            "purchase_date", col("lat").alias("to_lat"), col("lon").alias("to_lon")
        )
        .agg(
            F.min(struct(col("customer_city").alias("weather_city"), *_READINGS)).alias(
                "day"
            )
        )
    )

    matches = [
        weather_days.withColumns(
            {"weather_city": col("customer_city"), "distance_km": lit(0.0)}
        )
    ]
    for radius in _compute_search_radii(candidates, max_distance_km):
        unmatched = materialize(unmatched)
        matches.append(
            materialize(_find_nearest_within_radius(unmatched, candidates, radius))
        )
        unmatched = unmatched.join(matches[-1], _CITY_DAY, "left_anti")
    return lookup_join(
        orders, reduce(DataFrame.unionByName, matches), _CITY_DAY, ["order_id"]
    )


def _compute_search_radii(candidates: DataFrame, max_radius: float) -> list[float]:
    """Return increasing radii, so cities in dense areas avoid joining every candidate within ``max_radius``."""
    points = candidates.select("to_lat", "to_lon").distinct()
    cell_counts = points.groupBy(
        _grid_cell_id(_to_grid_position("to_lat", "to_lon", max_radius))
    ).count()
    density_ratio = (cell_counts.agg(F.max("count")).first()[0] or 1) / LENDERS_PER_CELL
    steps = max(0, math.ceil(math.log(density_ratio, WIDENING**2)))
    return [max_radius / WIDENING**step for step in range(steps, -1, -1)]


def _find_nearest_within_radius(
    unmatched: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    position = _to_grid_position("lat", "lon", radius)
    # The cell width matches the search diameter, so eight cells cover the search area.
    corners = product(*((axis - 0.5, axis + 0.5) for axis in position))
    pairs = unmatched.withColumn(
        "cell", explode(array(*map(_grid_cell_id, corners)))
    ).join(
        candidates.withColumn(
            "cell", _grid_cell_id(_to_grid_position("to_lat", "to_lon", radius))
        ),
        ["purchase_date", "cell"],
    )
    return (
        pairs.withColumn("distance_km", _great_circle_km())
        .where(col("distance_km") <= radius)
        .groupBy(*_CITY_DAY)
        .agg(F.min(struct("distance_km", "day")).alias("best"))
        .select(*_CITY_DAY, "best.distance_km", "best.day.*")
    )


def _to_grid_position(lat: str, lon: str, radius: float) -> list[Column]:
    """Convert to 3D Cartesian coordinates in cell widths, avoiding antimeridian and pole edge cases."""
    lat_rad = radians(lat)
    lon_rad = radians(lon)
    scale = EARTH_RADIUS_KM / (2 * radius + 1e-6)
    axes = cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    return [axis * scale for axis in axes]


def _grid_cell_id(position) -> Column:
    return xxhash64(*map(floor, position))


def _great_circle_km() -> Column:
    half_dlat, half_dlon = (
        radians(col(f"to_{name}") - col(name)) / 2 for name in ("lat", "lon")
    )
    cos_lat_product = cos(radians("lat")) * cos(radians("to_lat"))
    haversine = sin(half_dlat) ** 2 + cos_lat_product * sin(half_dlon) ** 2
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))

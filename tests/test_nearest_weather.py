"""Test the expanding nearest-neighbour weather search against an all-pairs comparison."""

import random
from datetime import date, datetime

from rainledger.queries import enrichment
from tests.builders import write_tables
from tests.comparison import assert_same_table, run_sql


def test_nearest_weather_handles_dense_clusters_antimeridian_and_pole(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    points = [(rng.gauss(-23.5, 0.05), rng.gauss(-46.6, 0.05)) for _ in range(300)]
    points += [(rng.gauss(-23.5, 2), rng.gauss(-46.6, 2)) for _ in range(60)]
    points += [
        (rng.random(), rng.choice([-1, 1]) * (180 - rng.random())) for _ in range(12)
    ]
    points += [(90 - rng.random(), rng.uniform(-180, 180)) for _ in range(12)]
    points += [points[0]] * 12 + [(91.0, 0.0), (None, None)] * 3
    cities = [f"city {number}" for number in range(len(points))]
    city_days = [(city, day) for city in cities for day in (1, 2)]
    tables = {
        "city_coordinates": [(city, *point) for city, point in zip(cities, points)],
        "shop_customers": [(city, city) for city in cities],
        "shop_orders": [
            (f"{c}/{d}", c, "delivered", datetime(2018, 1, d)) for c, d in city_days
        ],
        "daily_weather": [
            (city, date(2018, 1, day), 0, 0, rng.choice([None, 20, 31]), rng.random())
            for city, day in rng.sample(city_days, len(city_days) // 2)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    expected = run_sql(enrichment.NEAREST_CITY_WEATHER_SQL, data_dir)
    assert_same_table(enrichment.nearest_city_weather(spark, data_dir), expected)

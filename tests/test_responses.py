"""Fuzz the response decoders with wrongly typed JSON values and compare with a Python reference."""

import json
import random
from datetime import date

from rainledger.sources import responses
from tests.builders import make_df, collect_rows
from tests.marketplace import FETCHED_AT

MIXED_TYPE_VALUES = [
    None,
    True,
    "",
    "n/a",
    "NaN",
    "7.5",
    3,
    -0.25,
    [],
    [1, {"a": 2}],
    {},
    {"temp": [1]},
]


def generate_mutated_bodies(body, count: int = 600) -> list:
    """Return copies of ``body`` with random elements replaced by values of other types."""
    rng = random.Random(3)

    def mutate(value):
        if rng.random() < 0.06:
            return rng.choice(MIXED_TYPE_VALUES)
        if isinstance(value, dict):
            members = rng.sample(list(value.items()), k=len(value))
            return {key: mutate(member) for key, member in members}
        return list(map(mutate, value)) if isinstance(value, list) else value

    return [mutate(body) for _ in range(count)]


def get_at_path(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and key < len(value) else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def number(value) -> float | None:
    return float(value) if type(value) in (int, float) or value == "7.5" else None


def create_responses_df(spark, endpoint: str, bodies: list):
    rows = [
        (n, endpoint, "a", None, FETCHED_AT, 200, json.dumps(b))
        for n, b in enumerate(bodies)
    ]
    return make_df(spark, "weather_responses", rows)


def test_geocodes_require_numeric_lat_and_lon_in_first_candidate(spark):
    bodies = generate_mutated_bodies(
        [{"name": "a", "lat": -23.5, "lon": -46}, {"lat": 1, "lon": 2}]
    )
    rows = [
        (n, "a", FETCHED_AT, 200, json.dumps(body)) for n, body in enumerate(bodies)
    ]
    expected = []
    for n, body in enumerate(bodies):
        coordinates = [get_at_path(body, 0, name) for name in ("lat", "lon")]
        is_valid = all(type(degrees) in (int, float) for degrees in coordinates)
        expected.append((n, "a", *(coordinates if is_valid else [None, None])))
    decoded_df = responses.decode_geocodes(make_df(spark, "geocode_responses", rows))
    assert sorted(collect_rows(decoded_df)) == expected


def test_invalid_daily_value_does_not_affect_other_values(spark):
    days = ["2018-01-01", "2018-01-02", "2018-01-02"]
    array_fields = list(responses.DAILY_ARRAYS.values())
    bodies = generate_mutated_bodies(
        {"daily": {"time": days, **dict.fromkeys(array_fields, [1, 2.5, 61.0])}}
    )
    expected = []
    for n, body in enumerate(bodies):
        for index in range(len(days)):
            if get_at_path(body, "daily", "time", index) in days:
                *readings, code = (
                    number(get_at_path(body, "daily", field, index))
                    for field in array_fields
                )
                code = code if code and code.is_integer() else None
                expected.append(
                    (n, index, date.fromisoformat(days[index]), *readings, code)
                )
    decoded_df = responses.decode_daily_weather(
        create_responses_df(spark, "daily", bodies)
    )
    assert sorted(collect_rows(decoded_df.drop("customer_city", "source"))) == expected
    rain_df = decoded_df.select("response_id", "position", "rain_mm")
    assert sorted(collect_rows(rain_df)) == [(*row[:2], row[6]) for row in expected]


def test_invalid_hourly_value_does_not_affect_other_values(spark):
    reading = {
        "main": {"temp": 21.5, "humidity": 70},
        "rain": {"1h": 2},
        "weather": [{"main": "Rain"}, {"main": "Mist"}],
        "wind": {"speed": 10},
    }
    bodies = generate_mutated_bodies({"cnt": 2, "list": [reading, reading]})
    expected = []
    for n, body in enumerate(bodies):
        if isinstance(get_at_path(body, "list"), list) and body["list"]:
            paths = [
                ("main", "temp"),
                ("main", "humidity"),
                ("rain", "1h"),
                ("wind", "speed"),
            ]
            temp, humidity, rain, wind = (
                number(get_at_path(body, "list", 0, *path)) for path in paths
            )
            rain = 0 if get_at_path(body, "list", 0, "rain", "1h") is None else rain
            is_rain = get_at_path(body, "list", 0, "weather", 0, "main") == "Rain"
            expected.append(
                (n, temp, humidity, rain, wind and round(wind * 3.6, 1), is_rain)
            )
    decoded_df = responses.parse_history_observations(
        create_responses_df(spark, "history", bodies)
    ).selectExpr(
        "response_id",
        "temp_c",
        "humidity",
        "rain_mm",
        "wind_kmh",
        "weather_main <=> 'Rain'",
    )
    assert sorted(collect_rows(decoded_df)) == expected

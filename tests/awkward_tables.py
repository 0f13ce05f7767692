"""Small input tables covering nulls, duplicates, ties, hot keys and boundary values.

All rows, including the corrupted responses and records, are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

CITIES = [
    "vila alta",
    "Vila Alta",
    " vila alta ",
    "são brás",
    "sa\u0303o bra\u0301s",
    "barra; zona rural",
    'porto "velho", centro',
    "duas\nlinhas",
    "volta\rde carro",
    "barra\\invertida",
    "#quadra-7 d'oeste",
    "NA",
    "",
    "sem cache",
    "sem resposta",
]
STATES = ["SP", "SP", "RJ", "sp", "BA", "RS", "AM", "DF", "XX", "", None]
CATEGORIES = {
    "eletro": "electronics",
    "carro": "car_electronics",
    "festa": "party_supplies",
    "festas": "party_supplies",
    "relogio": "Smart_Watches",
    "cafe": "éclairs",
    "rascunho": None,
}
# Dates around DST transitions, a leap day and the boundaries of the calendar range.
DAYS = [
    date(2015, 12, 31),
    date(2016, 1, 1),
    date(2016, 2, 29),
    date(2017, 2, 18),
    date(2017, 4, 30),
    date(2017, 10, 15),
    date(2018, 2, 28),
    date(2018, 3, 1),
    date(2018, 4, 30),
    date(2018, 7, 1),
    date(2018, 12, 31),
    date(2019, 1, 1),
]
TIMES = [
    "00:00:00",
    "00:30:00",
    "05:59:59.999999",
    "06:00:00",
    "12:00:00",
    "18:00:00",
    "23:30:00",
]
TEMPERATURES = [
    None,
    math.nan,
    -10.1,
    -10.0,
    10.0,
    15.0,
    15.1,
    18.0,
    24.0,
    30.0,
    49.9,
    50.0,
]
RAINS = [None, math.nan, -1.0, 0.0, 0.0, 0.9, 1.0, 9.9, 10.0, 80.5]
CODES = [0, 63, 96, None]
COORDINATES = [(-23.5, -46.6), (1e-5, 7.0), (None, None), (-3.0, None), (math.nan, 1.0)]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.10", "0.20", "19.90", "50.00", "-5.00", "9876543.21"]),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[]",
    "7",
    "<html>502</html>",
    '{"error":true}',
]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def make_skewed_key(prefix: str, num_keys: int) -> str | None:
        """Return the hot key a third of the time, otherwise a valid, null or unmatched key."""
        if rng.random() < 1 / 3:
            return f"{prefix}0"
        return rng.choice(
            [None, f"{prefix}?", *(f"{prefix}{n}" for n in range(num_keys))]
        )

    def make_timestamp() -> datetime:
        return datetime.fromisoformat(f"{rng.choice(DAYS)} {rng.choice(TIMES)}")

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def with_duplicates(rows: list) -> list:
        return rng.sample(rows + rows[::5], k=len(rows + rows[::5]))

    def make_order(index: int) -> tuple:
        status = rng.choice(
            ["delivered"] * 12 + ["Delivered", "delivered ", "shipped", None]
        )
        estimated_delivery = make_timestamp()
        delay = timedelta(
            seconds=rng.choice([-200_000, -0.5, 0, 86_399, 86_400, 900_000])
        )
        timestamps = [
            make_timestamp(),
            make_timestamp(),
            estimated_delivery + delay,
            estimated_delivery,
        ]
        return (
            f"o{index}",
            make_skewed_key("c", 60),
            status,
            *map(maybe_null, timestamps),
        )

    def maybe_corrupt_json(body) -> str | None:
        text = json.dumps(body)
        return rng.choice(
            [text] * 9 + [text[:-1], text + "x", rng.choice(MALFORMED_BODIES)]
        )

    def make_reading() -> dict:
        fields = {
            "main": {
                "temp": rng.choice([21.5, "19", "warm"]),
                "humidity": maybe_null(70),
            },
            "wind": {"speed": rng.choice([0.125, 0.375, 2.7, None])},
            "rain": rng.choice(
                [{"1h": 2.5}, {"3h": 9}, [], {"1h": None}, {"1h": "wet"}]
            ),
            "weather": rng.choice(
                [[{"main": "Rain", "description": "chuva"}, 5], [], "none"]
            ),
        }
        return dict(rng.sample(sorted(fields.items()), k=rng.choice([2, 4, 4])))

    def make_daily_series() -> dict:
        days = rng.choices([*map(str, DAYS), None, "2017-02-30", "1/3/2018"], k=14)
        arrays = {
            name: rng.choices(
                [0, 1.0, 12.5, 31, None, "n/a"], k=rng.choice([9, 14, 14, 20])
            )
            for name in (
                "temperature_2m_max",
                "temperature_2m_mean",
                "precipitation_sum",
            )
        }
        codes = rng.choices([0, 61, 61.0, 61.5, 96, None], k=14)
        time = rng.choice([days, days, days, [], [None]])
        return {
            "daily": {
                "time": time,
                "weathercode": codes,
                "windspeed_10m_max": 4,
                **arrays,
            }
        }

    def make_weather_response(response_id: int) -> tuple:
        endpoint = rng.choice(
            ["daily", "history", "history", "history", "current", "Daily"]
        )
        bodies = {
            "history": {"list": [make_reading() for _ in range(response_id % 4)]},
            "current": make_reading(),
        }
        requested_for = maybe_null(
            make_timestamp() + timedelta(seconds=rng.choice([-1, 0, 600, 3600, 3601]))
        )
        status = rng.choice([200] * 8 + [203, 429, None])
        city = rng.choice(CITIES[:-1] + CITIES[:1] * 7)
        body = maybe_corrupt_json(bodies.get(endpoint, make_daily_series()))
        return (
            response_id,
            endpoint,
            city,
            requested_for,
            make_timestamp(),
            status,
            body,
        )

    def make_geocode_response(response_id: int) -> tuple:
        valid_candidate = {"lat": -response_id / 7, "lon": -40}
        first_candidate = rng.choice(
            [valid_candidate] * 6 + [{"lat": 1.5}, {"lat": "1.5", "lon": 2}, None]
        )
        status = rng.choice([200, 203, None])
        return (
            response_id,
            rng.choice(CITIES[:-1]),
            make_timestamp(),
            status,
            maybe_corrupt_json([first_candidate, "other"]),
        )

    def make_csv_record(record_id: int) -> tuple:
        dataset, header = rng.choice(
            [
                ("orders", "order_status,order_id,order_purchase_timestamp,channel"),
                ("items", "price,order_item_id,order_id"),
                ("payments", '"payment_value","payment_installments","payment_type"'),
                ("reviews", "review_comment_message,review_score"),
            ]
        )
        fields = [
            "a",
            "",
            "NA",
            '"None"',
            " 2.0 ",
            "2.5",
            "1.005",
            "-3",
            "1e3",
            '"12,50"',
        ]
        fields += ["9" * 20]
        fields += [
            "2017-10-15",
            "2018-02-30",
            "2018-01-02 03:04:05",
            '"um ""dois""\r\n\\três"',
        ]
        text = ",".join(rng.choices(fields, k=rng.randint(1, 4)))
        text = rng.choice([text] * 8 + [None, text + ',"open'])
        return record_id, f"{dataset}.csv", dataset, header, text

    choice = rng.choice
    return {
        "shop_orders": [make_order(index) for index in range(400)],
        "order_items": with_duplicates(
            [
                (
                    make_skewed_key("o", 400),
                    maybe_null(1),
                    make_skewed_key("p", 12),
                    choice(AMOUNTS),
                    choice(AMOUNTS),
                )
                for _ in range(1200)
            ]
        ),
        "products": [
            (f"p{n}", name)
            for n, name in enumerate([*CATEGORIES, "sem nome", None] * 2)
        ],
        "category_translations": list(CATEGORIES.items()),
        "shop_customers": [
            (f"c{n}", city, choice(STATES))
            for n, city in enumerate([*CITIES, None] * 4)
        ],
        "order_payments": with_duplicates(
            [
                (
                    make_skewed_key("o", 400),
                    payment_type,
                    choice([None, 0, 1, 12]),
                    choice(AMOUNTS),
                )
                for payment_type in [
                    "credit_card",
                    "credit_card",
                    "CREDIT_CARD",
                    "boleto",
                    None,
                ]
                * 160
            ]
        ),
        "order_reviews": with_duplicates(
            [
                (
                    make_skewed_key("o", 400),
                    choice([None, 0, 0, 1, 4, 5]),
                    'um,\n"dois"',
                )
                for _ in range(600)
            ]
        ),
        "city_coordinates": [
            (city, *coordinates)
            for city, coordinates in zip(CITIES[:12], COORDINATES * 3)
        ],
        "daily_weather": [
            (
                city,
                day,
                *rng.choices(TEMPERATURES, k=3),
                choice(RAINS),
                9.5,
                choice(CODES),
            )
            for city in CITIES[:13:3]
            for day in DAYS[1:]
        ],
        "geocode_responses": with_duplicates(
            [make_geocode_response(index) for index in range(40)]
        ),
        "weather_responses": with_duplicates(
            [make_weather_response(index) for index in range(700)]
        ),
        "csv_records": with_duplicates(
            [make_csv_record(index) for index in range(400)]
        ),
    }

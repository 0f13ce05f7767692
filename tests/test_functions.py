"""Test column functions on boundary values and nulls."""

import math
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from rainledger.functions import climate, commerce, dates, numbers, places
from tests.builders import apply, make_df, collect_rows

NOON = datetime(2017, 10, 14, 12)

CASES = {
    dates.season: (
        "int",
        {
            12: "Verão",
            2: "Verão",
            3: "Outono",
            8: "Inverno",
            9: "Primavera",
            None: "Primavera",
        },
    ),
    dates.period_of_day: (
        "int",
        {
            5: "Madrugada",
            6: "Manhã",
            12: "Tarde",
            22: "Noite",
            23: "Madrugada",
            None: "Madrugada",
        },
    ),
    dates.day_name: (
        "timestamp_ntz",
        {datetime(2017, 10, 15, 0, 30): "Sunday", None: None},
    ),
    dates.hour: ("timestamp_ntz", {datetime(2017, 10, 15, 0, 30): 0}),
    dates.month_name: (
        "date",
        {date(2016, 1, 1): "January", date(2016, 12, 1): "December"},
    ),
    dates.iso_week: ("date", {date(2016, 1, 1): 53, date(2018, 12, 31): 1}),
    dates.year_month: ("date", {date(2016, 2, 29): "2016-02", None: None}),
    dates.is_weekend: (
        "date",
        {date(2018, 1, 5): False, date(2018, 1, 6): True, None: False},
    ),
    dates.whole_days_between: (
        ["timestamp_ntz"] * 2,
        {
            (NOON - timedelta(hours=6), NOON): -1,
            (NOON - timedelta(microseconds=1), NOON): -1,
            (NOON - timedelta(days=1), NOON): -1,
            (NOON + timedelta(seconds=86_399), NOON): 0,
            (NOON + timedelta(days=1), NOON): 1,
            (None, NOON): None,
        },
    ),
    climate.weather_description: (
        "int",
        {63: "Chuva moderada", 96: "Desconhecido", None: "Desconhecido"},
    ),
    climate.weather_category: (
        ["double"] * 2,
        {
            (10, 35): "Chuva intensa",
            (1, 35): "Chuva leve",
            (0.9, 30): "Calor extremo",
            (None, 24): "Quente",
            (0, 15): "Frio",
            (0, 15.1): "Agradável",
            (None, None): "Agradável",
        },
    ),
    climate.temperature_band: (
        "double",
        {
            -10.1: None,
            -10: "Muito frio",
            10: "Frio",
            17.9: "Frio",
            18: "Agradável",
            24: "Quente",
            30: "Muito quente",
            50: None,
            None: None,
        },
    ),
    climate.is_rainy: ("double", {1: True, 0.9: False, None: False}),
    climate.wind_kmh: (
        "double",
        {2.7: 9.7, 0.125: 0.4, 0.375: 1.4, 1.125: 4.0, None: None},
    ),
    commerce.category_group: (
        "string",
        {
            "party_supplies": "Livros e Cultura",
            "home_construction": "Casa e Decoração",
            "Smart_Watches": "Moda e Esporte",
            "market_place": "Alimentos",
            "unknown": "Outros",
            None: "Outros",
        },
    ),
    commerce.item_ticket: (
        ["double", "bigint"],
        {(40, 2): 20, (40, 0): 40, (None, None): None},
    ),
    commerce.is_late: ("bigint", {1: True, 0: False, None: False}),
    places.region: (
        "string",
        {
            "DF": "Centro-Oeste",
            "sp": "Desconhecido",
            "XX": "Desconhecido",
            None: "Desconhecido",
        },
    ),
    places.geocode_query: (
        "string",
        {
            "embu-guaçu": "Embu-Guaçu,BR",
            " SANTA d'oeste": " Santa D'Oeste,BR",
            "": ",BR",
        },
    ),
    numbers.ratio: (
        ["double"] * 2,
        {(1, 4): 0.25, (1, 0): 0, (1, None): 0, (None, 4): None},
    ),
    numbers.growth_pct: (
        ["double"] * 2,
        {(150, 100): 50, (None, 100): -100, (150, None): 0},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    input_types, cases = CASES[function]
    assert apply(spark, function, input_types, cases) == list(cases.values())


def test_heat_index_imputes_nulls_and_never_returns_nan(spark):
    readings = [
        (None, None),
        (25, 60),
        (30, 80),
        (-237.7, 50),
        (-240, 0),
        (math.inf, 50),
    ]
    heat_indices = apply(spark, climate.heat_index, ["double"] * 2, readings)
    assert heat_indices[:4] == pytest.approx(
        [27.2534, 27.2534, 37.1638, -241.7], abs=1e-4
    )
    assert not any(map(math.isnan, heat_indices))


def test_rounds_half_to_even(spark):
    rounded = apply(
        spark, lambda value: numbers.round_half_even(value, 1), "double", [0.25, 0.75]
    )
    assert rounded == [0.2, 0.8]


@pytest.mark.parametrize("icu", ["true", "false"])
def test_title_case_matches_python(spark, configure, icu):
    configure({"spark.sql.icu.caseMappings.enabled": icu})
    names = ["vila (2o distrito)", "sa\u0303o joa\u0303o", "1ºde maio", "a🙂b\nc_d"]
    names += ["ÁGUAS  ÚMIDAS", "ǆak"]
    assert apply(spark, places.title_case, "string", names) == [
        name.title() for name in names
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Sao_Paulo", "Pacific/Apia"])
def test_epoch_seconds_uses_offset_before_dst_transition(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    zone = "America/Sao_Paulo"
    dst_gap = datetime(2017, 10, 15, 0, 30)
    dst_overlap = datetime(2018, 2, 17, 23, 30, 0, 999_999)
    timestamps = [NOON, dst_gap, dst_overlap]
    seconds = apply(
        spark, lambda ts: dates.epoch_seconds(ts, zone), "timestamp_ntz", timestamps
    )
    assert seconds == [
        int(ts.replace(tzinfo=ZoneInfo(zone)).timestamp()) for ts in timestamps
    ]


def test_correlation_is_null_for_zero_variance_or_single_row(spark):
    pairs = {
        "line": [(1, 2), (2, 4), (3, 6), (None, 99)],
        "constant": [(0.1, 1), (0.1, 2), (0.1, 3), (7, None)],
        "single": [(1, 1)],
    }
    rows = [(name, *pair) for name, group in pairs.items() for pair in group]
    df = make_df(spark, {"name": "string", "x": "double", "y": "double"}, rows)
    result = dict(collect_rows(df.groupBy("name").agg(numbers.correlation(df.x, df.y))))
    assert result == {"line": pytest.approx(1), "constant": None, "single": None}

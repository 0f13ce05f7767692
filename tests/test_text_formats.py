"""Test parsing and formatting against the standard library. All malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import datetime
from decimal import Decimal
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st

from rainledger.functions import parsing
from rainledger.functions.locale_text import plain_decimal
from tests.builders import apply

large_example_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def assert_parses(spark, parser, cases):
    assert apply(spark, parser, "string", cases) == list(cases.values())


def test_parse_decimal(spark):
    valid = {" 1.005 ": "1.01", "+7": "7", "-0.994": "-0.99", "0." + "1" * 60: "0.11"}
    invalid = [
        "12,50",
        "R$ 9.90",
        ".5",
        "5.",
        "1e3",
        "1\n",
        "9" * 17,
        "9" * 16 + ".995",
        "٣",
        None,
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_parses(spark, parsing.parse_decimal, cases)


def test_parse_whole_number(spark):
    valid = {"2.0": 2, " -3 ": -3, "+007.000": 7, str(2**63 - 1): 2**63 - 1}
    invalid = ["2.5", "2.", "1e2", "", str(2**63), None]
    assert_parses(spark, parsing.parse_whole_number, valid | dict.fromkeys(invalid))


def test_parse_float(spark):
    valid = {"21.5": 21.5, "-1E2": -100, " 3 ": 3}
    invalid = ["NaN", "Infinity", "1e999", "12f", "0x1p3", "true", "", None]
    assert_parses(spark, parsing.parse_float, valid | dict.fromkeys(invalid))


def test_parse_timestamp(spark):
    valid = {
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "2016-02-29": datetime(2016, 2, 29),
    }
    invalid = [
        "2017-02-29",
        "15/10/2017 10:00",
        "2017-10-15 24:00:00",
        "2017-10-15T10:00:00",
        "2017",
    ]
    assert_parses(
        spark, parsing.parse_timestamp, valid | dict.fromkeys([*invalid, "0000-01-01"])
    )


@large_example_settings
@given(
    st.lists(st.lists(st.text('a ,"\r\n\\$🙂'), min_size=2, max_size=5), min_size=40)
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        apply(spark, parsing.csv_fields, "string", map(to_csv_record, records))
        == records
    )


def test_csv_fields_rejects_only_unclosed_quotes(spark):
    cases = {'a,"b': None, '"a""': None, '"a,b",",': None, '5" disk,': ['5" disk', ""]}
    assert_parses(spark, parsing.csv_fields, cases)


def test_csv_fields_parses_long_field_without_truncation(spark):
    comment = 'say "hi",\n' * 100_000
    record = '1,"{}"'.format(comment.replace('"', '""'))
    assert apply(spark, parsing.csv_fields, "string", [record]) == [["1", comment]]


def test_parse_json_accepts_same_inputs_as_stdlib(spark):
    rng = random.Random(1)
    document = '{"a": [1, -2.5e3, "x\\n"], "b": {"c": null, "d": [true]}, "e": "é"}'
    texts = [
        document,
        f" {document}\n",
        '{"a":1,"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        "",
        None,
    ]
    texts += [
        f"{document}{suffix}"
        for suffix in ("x", "}", ",{}", ',"z":1', '],"z":[1', document)
    ]
    for _ in range(3000):
        pos = rng.randrange(len(document))
        replacement = rng.choice(["", *'{}[]",:0 \t\\'])
        texts.append(
            document[:pos] + replacement + document[pos + rng.choice([0, 1, 1, 99]) :]
        )

    def get_expected_keys(text):
        try:
            return sorted(json.loads(text, parse_constant=int).keys())
        except (TypeError, ValueError, AttributeError):
            return None

    parsed = apply(
        spark, partial(parsing.parse_json, schema="map<string,string>"), "string", texts
    )
    actual_keys = [
        None if entries is None else sorted(dict(entries)) for entries in parsed
    ]
    assert dict(zip(texts, actual_keys)) == {
        text: get_expected_keys(text) for text in texts
    }


def test_plain_decimal_uses_shortest_round_trip_representation(spark):
    rng = random.Random(2)
    values = [
        0.0,
        -22.5,
        125.0,
        13221498.1,
        1e7,
        1e-4,
        0.1 + 0.2,
        2.82879384806159e17,
        1e22,
    ]
    values += [rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 16) for _ in range(3000)]
    values += [round(rng.uniform(0, 1e12), 2) for _ in range(1000)]

    def format_fixed_point(value):
        text = format(Decimal(repr(value)), "f")
        return text if "." in text else f"{text}.0"

    assert apply(spark, plain_decimal, "double", values) == list(
        map(format_fixed_point, values)
    )


@large_example_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=60))
def test_plain_decimal_round_trips_any_finite_float(spark, values):
    texts = apply(spark, plain_decimal, "double", values)
    assert all(set(text) <= set("-.0123456789") for text in texts)
    assert list(map(float, texts)) == values

"""Decode raw responses from the geocoding and weather APIs.

Delivery is at least once, so rows with the same ``response_id`` are duplicates. Malformed
response bodies never fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    explode,
    from_json,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from rainledger.functions.climate import wind_kmh
from rainledger.functions.numbers import finite_or_null, integer_or_null
from rainledger.functions.parsing import (
    parse_first_element,
    parse_date,
    parse_float,
    parse_json,
)
from rainledger.sources.sizes import repartition_for_parallelism

HTTP_OK = 200

# Provider names written to the ``source`` column of decoded rows.
DAILY_SOURCE = "open_meteo"
HISTORY_SOURCE = "openweather_history"
CURRENT_SOURCE = "openweather_current"

# Maps each output column to its array in a daily response. The arrays are parallel to ``time``.
DAILY_ARRAYS = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "temp_mean_c": "temperature_2m_mean",
    "rain_mm": "precipitation_sum",
    "wind_kmh": "windspeed_10m_max",
    "wmo_code": "weathercode",
}

POINT_READINGS = (
    "temp_c",
    "humidity",
    "rain_mm",
    "wind_kmh",
    "weather_main",
    "weather_desc",
)

# Numbers and array elements are read as strings so a malformed value does not affect the others.
_READING_SCHEMA = (
    "main struct<temp: string, humidity: string>, wind struct<speed: string>,"
    " rain struct<`1h`: string>, weather array<string>"
)


def parse_geocode_responses(responses: DataFrame) -> DataFrame:
    """Return the first candidate's coordinates per input row; both are null if there is no match."""
    candidates = parse_json(col("response_body"), "array<string>")
    parsed = _with_column_evaluated_once(
        responses, "place", parse_first_element(candidates, "lat double, lon double")
    )
    lat = finite_or_null(col("place.lat"))
    lon = finite_or_null(col("place.lon"))
    return parsed.select(
        "response_id",
        "customer_city",
        when(lon.isNotNull(), lat).alias("lat"),
        when(lat.isNotNull(), lon).alias("lon"),
    )


def decode_geocodes(responses: DataFrame) -> DataFrame:
    """Apply :func:`parse_geocode_responses` and deduplicate to one row per response."""
    return parse_geocode_responses(responses).distinct()


def filter_successful_calls(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where(
        (col("endpoint") == endpoint) & (col("http_status") == HTTP_OK)
    )


def filter_calls_with_days(daily_calls: DataFrame) -> DataFrame:
    """Keep daily calls whose body has at least one valid date, without parsing the readings."""
    has_day = exists(_daily_times(), lambda day: parse_date(day).isNotNull())
    return _with_column_evaluated_once(
        repartition_for_parallelism(daily_calls), "has_day", has_day
    ).where("has_day")


def explode_days(daily_calls: DataFrame) -> DataFrame:
    """Explode each body into one row per valid date. Short or missing arrays give null readings."""
    days = _with_daily_arrays(daily_calls).select(
        "response_id",
        "customer_city",
        posexplode(arrays_zip("time", *DAILY_ARRAYS)).alias("position", "day"),
    )
    readings = {name: finite_or_null(days.day[name]) for name in DAILY_ARRAYS}
    readings["wmo_code"] = integer_or_null(days.day["wmo_code"]).try_cast("int")
    return days.select(
        "response_id",
        "position",
        "customer_city",
        parse_date(days.day["time"]).alias("weather_date"),
        *(reading.alias(name) for name, reading in readings.items()),
        lit(DAILY_SOURCE).alias("source"),
    ).where("weather_date is not null")


def decode_daily_weather(responses: DataFrame) -> DataFrame:
    """Return one row per daily response and day. Responses are deduplicated before parsing."""
    calls = filter_successful_calls(responses, "daily")
    deduplicated = calls.select(
        "response_id", "customer_city", "response_body"
    ).distinct()
    return explode_days(repartition_for_parallelism(deduplicated))


def parse_history_observations(responses: DataFrame) -> DataFrame:
    """Parse the first hourly reading of each usable history response, keeping duplicates."""
    calls = repartition_for_parallelism(filter_successful_calls(responses, "history"))
    usable_calls = _with_column_evaluated_once(calls, "hours", _history_hours()).where(
        array_size("hours") > 0
    )
    reading = parse_first_element(col("hours"), _READING_SCHEMA)
    return _parse_observations(usable_calls, reading, "requested_for", HISTORY_SOURCE)


def parse_current_observations(responses: DataFrame) -> DataFrame:
    """Parse the reading of each usable current-conditions response, keeping duplicates."""
    usable_calls = filter_successful_calls(responses, "current").where(
        _is_nonempty_json_object()
    )
    reading = from_json("response_body", _READING_SCHEMA)
    return _parse_observations(usable_calls, reading, "fetched_at", CURRENT_SOURCE)


def is_usable() -> Column:
    """Check whether a weather response succeeded and has the payload expected for its endpoint."""
    endpoint = col("endpoint")
    has_payload = (
        when(endpoint == "daily", array_size(_daily_times()) > 0)
        .when(endpoint == "history", array_size(_history_hours()) > 0)
        .when(endpoint == "current", _is_nonempty_json_object())
    )
    return when(col("http_status") == HTTP_OK, has_payload).eqNullSafe(True)


def _daily_times() -> Column:
    body = parse_json(
        col("response_body"), "struct<daily: struct<time: array<string>>>"
    )
    return body["daily"]["time"]


def _with_daily_arrays(calls: DataFrame) -> DataFrame:
    """Add ``time`` and an array of doubles for each reading.

    Parsing directly as doubles is several times faster than casting from strings, but one
    malformed element nulls its whole array. Only those bodies fall back to string parsing.
    """

    def parse_body(element_type: str) -> Column:
        array_fields = ", ".join(
            f"{field}: array<{element_type}>" for field in DAILY_ARRAYS.values()
        )
        schema = f"daily struct<{array_fields}>, _misfit string"
        return from_json(
            "response_body", schema, {"columnNameOfCorruptRecord": "_misfit"}
        )

    matches_schema = col("numbers._misfit").isNull()
    calls = _with_column_evaluated_once(calls, "numbers", parse_body("double"))
    calls = _with_column_evaluated_once(
        calls, "texts", when(~matches_schema, parse_body("string"))
    )

    def extract_readings(field: str) -> Column:
        fallback_values = transform(f"texts.daily.{field}", parse_float)
        values = when(matches_schema, col(f"numbers.daily.{field}")).otherwise(
            fallback_values
        )
        return coalesce(values, array())

    arrays = {name: extract_readings(field) for name, field in DAILY_ARRAYS.items()}
    return calls.withColumns({"time": _daily_times(), **arrays})


def _history_hours() -> Column:
    return parse_json(col("response_body"), "struct<list: array<string>>")["list"]


def _is_nonempty_json_object() -> Column:
    return size(parse_json(col("response_body"), "map<string, string>")) > 0


def _parse_observations(
    calls: DataFrame, reading: Column, time_column: str, source: str
) -> DataFrame:
    parsed = _with_column_evaluated_once(calls, "reading", reading)
    weather_condition = parse_first_element(
        col("reading.weather"), "main string, description string"
    )
    return parsed.select(
        "response_id",
        "customer_city",
        time_column,
        parse_float(col("reading.main.temp")).alias("temp_c"),
        parse_float(col("reading.main.humidity")).alias("humidity"),
        # The API omits rain when there is none, so missing means 0. Unparseable values become null.
        parse_float(coalesce("reading.rain.1h", lit("0"))).alias("rain_mm"),
        wind_kmh(parse_float(col("reading.wind.speed"))).alias("wind_kmh"),
        weather_condition["main"].alias("weather_main"),
        weather_condition["description"].alias("weather_desc"),
        lit(source).alias("source"),
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a single-row generator so filters on it do not re-evaluate ``expr``."""
    return df.withColumn(name, explode(array(expr)))

"""Strict string parsers. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    concat,
    flatten,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from rainledger.functions.numbers import finite_or_null

_NUMBER = r"^ *[+-]?\d+(\.\d+)? *\z"
_INTEGER = r"^ *([+-]?\d+)(?:\.0+)? *\z"
_FLOAT = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\s*\z"
_DAY = r"^(?!0000)\d{4}-\d\d-\d\d"
_DATE = _DAY + r"\z"
_TIMESTAMP = _DAY + r"( \d\d:\d\d:\d\d)?\z"

# One CSV field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_CSV_FIELD = rf'\G((?:{_QUOTED}|(?!"))[^,]*+),'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_decimal(text: Column, decimal_type: str = "decimal(18,2)") -> Column:
    """Parse a decimal with an optional sign and fraction, rounding half up; '12,50' gives null."""
    return when(text.rlike(_NUMBER), text.try_cast(decimal_type))


def parse_whole_number(text: Column) -> Column:
    """Parse a bigint, allowing a zero fractional part: '2.0' gives 2 and '2.5' gives null."""
    return regexp_extract(text, _INTEGER, 1).try_cast("long")


def parse_float(text: Column) -> Column:
    """Parse a finite double in plain or scientific notation."""
    return when(text.rlike(_FLOAT), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse YYYY-MM-DD HH:MM:SS, or YYYY-MM-DD for midnight, as a timezone-naive timestamp."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def csv_fields(record: Column, blank_as_null: bool = False) -> Column:
    """Split an RFC 4180 record into fields, or return null if it has an unclosed quote.

    With ``blank_as_null``, an empty field is null and only ``""`` gives an empty string.
    ``from_csv`` is unsuitable because it needs the field count and accepts unclosed quotes.
    """

    def parse_field(field: Column) -> Column:
        return when(field != "", _unquote(field)) if blank_as_null else _unquote(field)

    split_fields = split(record, ",")
    if blank_as_null:
        has_blank = concat(lit(","), record, lit(",")).contains(",,")
        with_nulls = transform(split_fields, lambda field: when(field != "", field))
        split_fields = when(has_blank, with_nulls).otherwise(split_fields)
    # Matching stops at an unclosed quote, so the rejoined fields would not equal the record.
    matched_fields = regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD), 1)
    return when(~record.contains('"'), split_fields).when(
        array_join(matched_fields, ",") == record,
        transform(matched_fields, parse_field),
    )


def parse_csv_header(line: Column) -> Column:
    """Parse column names from a header line, stripping any leading byte-order mark."""
    return csv_fields(regexp_replace(line, "^\ufeff", ""))


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, f"^{_QUOTED}", "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_json(text: Column, schema: str) -> Column:
    """Parse a well-formed JSON document. Values that do not match the schema's types become null.

    ``from_json`` alone ignores trailing content and returns partial results on a syntax error.
    To detect both, the text is wrapped in an object, whose final sentinel field is reached only
    if the syntax is valid, and in an array, which must contain exactly one value.
    """
    object_json = concat(lit('{"value":'), text, lit(',"end":true}'))
    array_json = concat(lit('{"values":['), text, lit("]}"))
    is_well_formed = from_json(object_json, "end boolean", _STRICT_JSON)["end"]
    parsed = from_json(array_json, f"values array<{schema}>", _STRICT_JSON)["values"]
    singleton = flatten(F.filter(array(parsed), lambda values: array_size(values) == 1))
    return when(is_well_formed, get(singleton, 0))


def parse_first_element(json_values: Column, schema: str) -> Column:
    """Parse only the first JSON string in an array, so the rest need not match the schema."""
    return from_json(get(json_values, 0), schema, _STRICT_JSON)

"""Format and parse values for Brazilian-locale BI tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    greatest,
    lit,
    overlay,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, FractionalType


def to_locale_text(value: Column, data_type: DataType) -> Column:
    """Format values as strings with decimal commas and capitalised booleans, preserving nulls."""
    if isinstance(data_type, FractionalType):
        return replace(plain_decimal(value.cast("double")), lit("."), lit(","))
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    return value.cast("string")


def from_locale_text(text: Column, type_name: str) -> Column:
    """Parse a string produced by :func:`to_locale_text` as ``type_name``."""
    if type_name.startswith(("double", "decimal")):
        text = replace(text, lit(","), lit("."))
    return text.try_cast(type_name)


def plain_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest round-trip decimal with a fractional part and no exponent.

    Spark's string cast already does this between 0.001 and ten million.
    """
    text = value.cast("string")
    expanded = get(
        transform(_round_trip_scientific_forms(value), _scientific_to_plain), 0
    )
    return when(text.contains("E"), expanded).otherwise(text)


def _round_trip_scientific_forms(value: Column) -> Column:
    """Return round-trip scientific notations, shortest first; older JVMs print extra digits."""
    formats = split(lit("%.14e %.15e %.16e"), " ")
    candidates = transform(formats, lambda fmt: printf(fmt, value))
    return F.filter(candidates, lambda candidate: candidate.cast("double") == value)


def _scientific_to_plain(scientific: Column) -> Column:
    exponent = substring_index(scientific, "e", -1).cast("int")
    digits = regexp_replace(scientific, r"e.*|\D", "")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    with_decimal_point = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    trimmed = regexp_replace(with_decimal_point, r"(?<!\.)0+$", "")
    return concat(regexp_extract(scientific, "^-?", 0), trimmed)

"""Spark expressions that validate the check digits of card, account and taxpayer numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    substring,
    transform,
    when,
)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _array_sum(transform(_char_values(reverse(digits)), luhn_term)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check that an IBAN is 1 mod 97 with its first four characters moved to the end (ISO 13616)."""
    rearranged = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(_char_values(rearranged), lit(0), update_remainder) == 1


def passes_cpf(digits: Column) -> Column:
    """Validate both modulo-11 check digits of a Brazilian taxpayer number (CPF).

    Numbers with eleven identical digits are never issued and are rejected.
    """

    def check_digit_matches(length: int) -> Column:
        payload = _char_values(substring(digits, 1, length))
        weighted_sum = _array_sum(
            transform(payload, lambda digit, i: digit * (length + 1 - i))
        )
        return weighted_sum * 10 % 11 % 10 == substring(digits, length + 1, 1).cast(
            "int"
        )

    return check_digit_matches(9) & check_digit_matches(10) & ~digits.rlike(r"^(.)\1*$")


def _char_values(text: Column) -> Column:
    """Map each character to its base-36 value: 0 to 9 for digits, 10 to 35 for letters."""
    chars = regexp_extract_all(text, lit("."), 0)
    return transform(chars, lambda char: conv(char, 36, 10).cast("int"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda total, value: total + value)

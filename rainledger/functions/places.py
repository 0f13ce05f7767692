"""Attributes of Brazilian states and city names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
)

from rainledger.functions.labels import label_by_members

# The five regions of Brazil and their state codes.
REGION_STATES = {
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
UNKNOWN_REGION = "Desconhecido"

_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_OR_SEPARATOR = f"[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+"


def region(state: Column) -> Column:
    """Look up the region for a state code by exact match."""
    return label_by_members(state, REGION_STATES, UNKNOWN_REGION)


def title_case(text: Column) -> Column:
    """Capitalise every sequence of letters; ``initcap`` alone misses those after a hyphen."""
    tokens = regexp_extract_all(text, lit(_WORD_OR_SEPARATOR), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def normalize_city_name(city: Column) -> Column:
    """Lowercase a name, strip Portuguese accents (NFC or NFD) and normalize whitespace."""
    unaccented = translate(lower(city), "áàâãéêíóôõúüç", "aaaaeeiooouuc")
    return trim(regexp_replace(regexp_replace(unaccented, r"\p{M}", ""), r"\s+", " "))


def geocode_query(city: Column, country: str = "BR") -> Column:
    """The search text for a geocoding service, such as ``Embu-Guaçu,BR``."""
    return concat(title_case(city), lit(f",{country}"))

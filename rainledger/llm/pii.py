"""Detect and redact personally identifiable information (PII).

Regular expressions find candidate spans. A validator, such as a checksum, accepts or rejects each
one, and context words raise or lower its score. Only the matching runs in Python, as Spark's
built-in functions do not return the offsets of all matches. No shuffle is required.
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    forall,
    get,
    least,
    length,
    lit,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rainledger.llm import batches
from rainledger.llm.checksums import (
    extract_digits,
    passes_cpf,
    passes_luhn,
    passes_mod_97,
)
from rainledger.llm.rows import text_or_empty
from rainledger.sources.sizes import repartition_for_parallelism

# Scores are in hundredths. Context words within CONTEXT_CHARS of a span add SUPPORT (positive
# context) or subtract DOUBT (negative context).
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 35, 30
NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|isbn|sku|serial|tracking|version|build|commit|checksum"
)

_CARD_CONTEXT_WORDS = (
    "card|credit|debit|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta|cartão"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono|telefone"
)
_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
# Every pattern requires one of these characters, and none matches across lines.
_PREFILTER_PATTERN = re.compile("[0-9@]")
_CANDIDATES_SCHEMA = (
    "array<struct<kind int, start int, end int, value string, context string>>"
)


class Recogniser(NamedTuple):
    """A detection rule for one kind of PII. The pattern's capture group, if any, is the span."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    supporting_words: str


def _always_valid(value: Column) -> Column:
    return lit(True)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(8, 15)


def _is_card(min_digits: int) -> Callable[[Column], Column]:
    return lambda value: when(
        length(extract_digits(value)).between(min_digits, 19),
        passes_luhn(extract_digits(value)),
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


# Unambiguous formats: negative context never lowers their score below the default threshold.
HIGH_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "email",
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _always_valid,
        90,
        "e-?mail|contact",
    ),
    Recogniser(
        "ip", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip, 80, "ip|host|server|address"
    ),
    Recogniser(
        "card", r"[0-9](?:[\x20-]?[0-9]){15,}", _is_card(16), 85, _CARD_CONTEXT_WORDS
    ),
    Recogniser(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 80, _PHONE_CONTEXT_WORDS
    ),
)
# Formats that context can confirm or reject. A "pan" is a card number that is short or adjacent to
# other digits, and a "tel" is the equivalent for North American phone numbers.
MEDIUM_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        80,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recogniser(
        "pan",
        r"\b(?:[2-6][0-9]{15}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}"
        r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b",
        _is_card(15),
        55,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "cpf",
        r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        lambda value: passes_cpf(extract_digits(value)),
        70,
        "cpf",
    ),
    Recogniser(
        "ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", _is_ssn, 40, "ssn|social security"
    ),
    Recogniser(
        "tel",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b",
        _always_valid,
        55,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "tel",
        r"\b[0-9]{3}[-. ][0-9]{3}[-. ][0-9]{4}\b",
        _always_valid,
        30,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "secret",
        r"""[=:] ?["']?([A-Za-z0-9_+/-]{20,})""",
        lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        30,
        "token|secret|password|passwd|key|apikey|bearer",
    ),
)
RECOGNISERS = HIGH_CONFIDENCE_RECOGNISERS + MEDIUM_CONFIDENCE_RECOGNISERS
PII_KINDS = list(dict.fromkeys(recogniser.kind for recogniser in RECOGNISERS))
HIGH_CONFIDENCE_KINDS = [recogniser.kind for recogniser in HIGH_CONFIDENCE_RECOGNISERS]


def with_pii_spans(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``pii``: the ``kind``, ``start``, ``end`` and ``score`` of each span in ``text``.

    Offsets are 0-based code points, ends are exclusive, and spans are in text order. Matches of
    one pattern are leftmost and non-overlapping, and substrings of a match that fails validation
    are not retried. Spans of different kinds may overlap, but a medium-confidence span contained
    in the previous span is dropped. A null or empty text has no spans.
    """
    patterns = [re.compile(recogniser.pattern) for recogniser in RECOGNISERS]
    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_candidates(text, patterns) for text in texts.to_pylist()], arrow_type
        )

    def should_keep(span: Column, index: Column) -> Column:
        ends_after_previous = (index == 0) | (
            get("pii", index - 1)["end"] < span["end"]
        )
        return span["kind"].isin(HIGH_CONFIDENCE_KINDS) | ends_after_previous

    scored = transform(
        batches.map_chunks(text_or_empty(), lambda: match_batch, _CANDIDATES_SCHEMA),
        _score_candidate,
    )
    accepted = F.filter(scored, lambda span: span["score"] >= min_score)
    annotated_docs = repartition_for_parallelism(docs).withColumn("pii", accepted)
    return annotated_docs.withColumn("pii", F.filter("pii", should_keep))


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace each ``pii`` span in ``text`` with its kind, e.g. ``[EMAIL]``, preserving nulls."""

    def redact_text(text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]) if spans else text

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return annotated_docs.withColumn(
        "text", arrow_udf(redact_batch, "string")("text", "pii")
    )


def _find_candidates(text: str, patterns: list[re.Pattern]) -> list[tuple]:
    spans = [
        (start, -end, kind)
        for line_start, line_end in _iter_candidate_lines(text)
        for kind, pattern in enumerate(patterns)
        for start, end in _iter_match_spans(pattern, text, line_start, line_end)
    ]
    candidates = []
    for start, negated_end, kind in sorted(spans):
        end = -negated_end
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        candidates.append(
            (kind, start, end, text[start:end], f"{before} {after}".lower())
        )
    return candidates


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start()) + 1 or len(text)
        yield start, end


def _iter_match_spans(
    pattern: re.Pattern, text: str, cursor: int, line_end: int
) -> Iterator[tuple[int, int]]:
    """Yield match spans. A match starting at an @ is extended over its required email local part.

    Matching the local part first would take quadratic time on long words.
    """
    for match in pattern.finditer(text, cursor, line_end):
        start, end = match.span(pattern.groups)
        if text[start] == "@":
            while start > cursor and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
                start -= 1
        if text[start] != "@":
            yield start, end
            cursor = end


def _score_candidate(proposal: Column) -> Column:
    """Convert a candidate to a scored span. The score is null if validation fails."""

    def context_contains(words: str) -> Column:
        return (
            proposal["context"].rlike(rf"(?<!\p{{L}})({words})(?!\p{{L}})").cast("int")
        )

    def add_case(cases, indexed_recogniser: tuple[int, Recogniser]) -> Column:
        index, recogniser = indexed_recogniser
        points = recogniser.score + SUPPORT * context_contains(
            recogniser.supporting_words
        )
        points_if_valid = when(
            recogniser.is_valid(proposal["value"]), least(points, lit(100))
        )
        return cases.when(proposal["kind"] == index, points_if_valid)

    points = reduce(add_case, enumerate(RECOGNISERS), F) - DOUBT * context_contains(
        NEGATIVE_CONTEXT_WORDS
    )
    return struct(
        lit([recogniser.kind for recogniser in RECOGNISERS])[proposal["kind"]].alias(
            "kind"
        ),
        proposal["start"].alias("start"),
        proposal["end"].alias("end"),
        (points / 100).alias("score"),
    )

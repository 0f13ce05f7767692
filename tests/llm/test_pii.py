"""Test PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rainledger.llm import pii, queries
from tests.builders import collect_row_counts, physical_plan, collect_rows
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_DOCUMENTS, documents, write_corpus


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def build_reference_report(doc_id, text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def collect_pii_spans(spark, *texts):
    spans_df = pii.with_pii_spans(documents(spark, enumerate(texts))).select(
        "doc_id", "pii"
    )
    return [
        [
            (span["kind"], texts[doc_id][span["start"] : span["end"]], span["score"])
            for span in spans
        ]
        for doc_id, spans in sorted(collect_rows(spans_df))
    ]


def test_pii_report_matches_regex_reference(spark, tmp_path, sample_dir):
    fragments = [
        "a@b.co",
        "@",
        "x.y",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "🙂",
        "+",
        "(",
        "1",
        "25",
        "0007",
        "300",
    ]
    fragments += [
        "1.2.3.4",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+49 30 1234567",
        " order ",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(1500)
    ] + EDGE_CASE_DOCUMENTS
    rows += enumerate(
        pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    )
    report_df = queries.personal_data(
        spark, write_corpus(tmp_path, documents=(DOCUMENTS, rows))
    )
    assert collect_row_counts(report_df.drop("spans")) == Counter(
        build_reference_report(*row[:2]) for row in rows
    )


def test_checksums_validate_candidate_matches(spark):
    valid = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    valid += ["529.982.247-25", "3782 822463 10005"]
    invalid = [value[:-1] + "7" for value in valid] + ["111.111.111-11"]
    kinds = [
        [span[0] for span in spans]
        for spans in collect_pii_spans(spark, *valid, *invalid)
    ]
    assert kinds == [["iban"], ["iban"], ["cpf"], ["pan"], [], [], [], [], []]


def test_context_words_adjust_confidence_score(spark):
    key = "0a1b2c3d4e5f6a7b8c9d0e1f"
    cases = {
        "555-123-4567": [],
        "Call 555-123-4567": [("tel", "555-123-4567", 0.65)],
        "call about order 555-123-4567": [],
        "SSN 123-45-6789 or 000-45-6789": [("ssn", "123-45-6789", 0.75)],
        f'api_key = "{key}"': [("secret", key, 0.65)],
        f"commit: {key}": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "card 4111111111111111": [("card", "4111111111111111", 1.0)],
        "4111111111111111 5500000000000004": [
            ("pan", "4111111111111111", 0.55),
            ("pan", "5500000000000004", 0.55),
        ],
    }
    assert collect_pii_spans(spark, *cases) == list(cases.values())


@pytest.mark.parametrize("unit", ["1", "a", "1.", "a@", "+1 "])
def test_scans_long_repetitive_text_in_linear_time(spark, unit):
    assert collect_pii_spans(spark, unit * 40_000 + " x@y.org")[0][-1][:2] == (
        "email",
        "x@y.org",
    )


def test_redacts_overlapping_spans_without_shuffle(spark):
    texts = ["é🙂 a@b.co, 1.2.3.4@c.de!", "clean", "", None]
    redacted_df = pii.redact(pii.with_pii_spans(documents(spark, enumerate(texts))))
    assert [row[1] for row in sorted(collect_rows(redacted_df))] == [
        "é🙂 [EMAIL], [EMAIL]!",
        *texts[1:],
    ]
    assert "Exchange" not in physical_plan(redacted_df)

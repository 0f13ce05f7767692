"""Test winnowing-based decontamination against a brute-force SQL join on all n-grams."""

import random

import pytest

from rainledger.llm import queries
from rainledger.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import collect_row_counts, make_df, collect_rows
from tests.comparison import assert_same_table
from tests.llm.corpus import BENCHMARK, DOCUMENTS, documents, run_sql, write_corpus


def assert_matches_sql(spark, data_dir):
    expected = run_sql(
        queries.BENCHMARK_CONTAMINATION_SQL, data_dir, "documents", "benchmark"
    )
    assert {True, False} == set(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_contamination_report_matches_sql(spark, request, folder):
    assert_matches_sql(spark, request.getfixturevalue(folder))


def test_matches_sql_for_repetitive_texts_and_varied_item_lengths(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)

    def generate_text(num_words):
        return " ".join(rng.choices(["a", "B,", "é"], [6, 3, 1], k=num_words))

    docs = [(n, generate_text(rng.randrange(80))) for n in range(150)] + [
        (150, "a " * 200)
    ]
    items = [(n, generate_text(n % 22 + 3)) for n in range(44)] + [(99, "a " * 30)]
    data_dir = write_corpus(
        tmp_path, documents=(DOCUMENTS, docs), benchmark=(BENCHMARK, items)
    )
    assert_matches_sql(spark, data_dir)


def test_contamination_requires_ten_word_overlap(spark):
    words = [f"w{n}" for n in range(30)]
    benchmark_df = make_df(spark, BENCHMARK, [(7, " ".join(words))])
    doc_words = [["x", *words[3:15], "y", *words[20:]], words[:9], words[9:18]]
    docs_df = documents(spark, enumerate(map(" ".join, doc_words)))
    report_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "spans", "item_ids"
    )
    expected_spans = [{"start": 1, "end": 13}, {"start": 14, "end": 24}]
    assert sorted(collect_rows(report_df)) == [
        (0, expected_spans, [7]),
        (1, [], []),
        (2, [], []),
    ]
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(docs_df.where("doc_id > 0"))
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_row_counts(docs_df)

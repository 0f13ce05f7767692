"""Test the corpus pipeline on injected bad records, and every query on empty tables."""

import pytest

import corpus_pipeline
from rainledger.llm import queries
from rainledger.llm.rows import stored
from tests.builders import collect_row_counts, collect_rows
from tests.llm.corpus import BENCHMARK, DOCUMENTS, generate_random_text, write_corpus


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    benchmark_text = generate_random_text("item", 30)
    original_text = generate_random_text("original", 5000)
    clean_rows = [
        (n, generate_random_text(n, 60), "xx", [None, "a", "b"][n % 3])
        for n in range(30)
    ]
    clean_rows += [
        (30, original_text, None, "a"),
        (None, generate_random_text("no id", 60), "xx", "a"),
    ]
    bad_rows_by_stage = {
        "language_id": [(40, None), (41, ""), (42, "12 34")],
        "exact_dedup": [(43, clean_rows[0][1].replace(" ", "\n ")), clean_rows[1]],
        "near_dedup": [(44, original_text + " more")],
        "decontamination": [
            (45, f"{generate_random_text('leak', 40)} {benchmark_text.upper()}")
        ],
    }
    rows = clean_rows + sum(bad_rows_by_stage.values(), [])
    data_dir = write_corpus(
        tmp_path,
        documents=(DOCUMENTS, rows),
        benchmark=(BENCHMARK, [(1, benchmark_text)]),
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = stored(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes and collect_row_counts(
            filtered_df
        ) <= collect_row_counts(docs_df)
        assert {
            row[0]
            for row in collect_row_counts(docs_df) - collect_row_counts(filtered_df)
        } == {row[0] for row in bad_rows_by_stage[name]}
        docs_df = filtered_df

    mixed_rows = collect_rows(
        mix_stage(spark, docs_df, data_dir).select("position", *DOCUMENTS)
    )
    assert [row[0] for row in mixed_rows] == list(range(1, len(mixed_rows) + 1))
    assert len(mixed_rows) > len(clean_rows) and {row[1:] for row in mixed_rows} <= set(
        clean_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.page_texts,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.exact_duplicates,
        queries.source_mix,
        queries.document_quality,
        queries.personal_data,
        queries.document_languages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.dtypes[0][1] == "bigint" and result_df.collect() == []

"""Test streaming deduplication against a SQL reference that groups by the full text."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from rainledger.llm import queries
from rainledger.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.builders import make_arrow_table, collect_row_counts, collect_rows
from tests.comparison import assert_same_table
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_DOCUMENTS, documents, run_sql


def collect_dedup_decisions(deduplicator):
    return sorted(
        collect_rows(deduplicator.catch_up().decisions().drop("digest", "locator"))
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_decisions_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(queries.EXACT_DUPLICATES_SQL, data_dir, "documents")
    assert_same_table(queries.exact_duplicates(spark, data_dir), expected)


def test_state_persists_across_restart_and_late_smaller_id_becomes_canonical(
    spark, tmp_path
):
    source_dir = tmp_path / "source files"
    state_dir = tmp_path / "state"
    source_dir.mkdir()
    pq.write_table(
        make_arrow_table(DOCUMENTS, [(5, "a b"), (6, "c")]), source_dir / "1.parquet"
    )
    assert collect_dedup_decisions(ExactDeduplicator(spark, source_dir, state_dir)) == [
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]

    pq.write_table(
        make_arrow_table(DOCUMENTS, [(1, "a\n b"), (7, "c"), (8, "c ")]),
        source_dir / "2.parquet",
    )
    assert collect_dedup_decisions(ExactDeduplicator(spark, source_dir, state_dir)) == [
        (1, 1, 2, True),
        (5, 1, 2, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
    ]
    assert "RocksDB" in (state_dir / "groups" / "offsets" / "1").read_text()


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, as_if_large):
    rows = [(n, ["aa", "bb", "c"][n % 3]) for n in range(36)]
    pq.write_table(make_arrow_table(DOCUMENTS, rows), tmp_path / "1.parquet")
    deduplicator = ExactDeduplicator(spark, tmp_path, digest=length)
    assert collect_dedup_decisions(deduplicator) == [
        (n, n % 3, 12, n < 3) for n in range(36)
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    duplicate_indices = {1, 5, 10, 12}
    expected_df = documents(
        spark,
        [
            row
            for n, row in enumerate(EDGE_CASE_DOCUMENTS)
            if n not in duplicate_indices
        ],
    )
    deduped_df = drop_exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
    assert deduped_df.columns == expected_df.columns and collect_row_counts(
        deduped_df
    ) == collect_row_counts(expected_df)


def test_reads_partitioned_input_in_place(spark, tmp_path):
    rows = [(1, "same", "xx"), (2, "same", "yy"), (3, "other", "yy")]
    documents(spark, rows).write.partitionBy("lang").parquet(str(tmp_path / "docs"))
    deduped_df = drop_exact_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    assert (
        sorted(collect_rows(deduped_df.select("doc_id", "text", "lang"))) == rows[::2]
    )
    assert any("/docs/lang=xx/" in path for path in deduped_df.inputFiles())

"""Test mixing targets against a reference redistribution, and order against schedule integrals."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rainledger.llm import queries
from rainledger.llm.mixing import mix_sources
from tests.builders import collect_row_counts, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, split_words


def create_schedules_df(spark, **weights_by_source):
    rows = [
        (source, list(map(float, weights)))
        for source, weights in weights_by_source.items()
    ]
    return spark.createDataFrame(
        rows, "source string, schedule array<double>"
    ).coalesce(1)


def compute_redistributed_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in targets
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
    result = queries.source_mix(spark, data_dir).collect()

    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)
    for source, target in compute_redistributed_targets(source_sizes).items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_training_order_follows_source_schedules(spark):
    docs_df = documents(
        spark,
        [(n, "five words in this text", None, "abcd"[n % 4]) for n in range(1200)],
    )
    schedules_df = create_schedules_df(spark, a=[0, 2], b=[2, 0], c=[0, 0, 4])
    order_df = mix_sources(docs_df, schedules_df, budget=0.75).order.select(
        "position", "time", "source"
    )
    positions, times, sources = zip(*sorted(collect_rows(order_df)))
    assert positions == tuple(range(1, 901)) and list(times) == sorted(times)
    for cutoff in (0.2, 0.5, 0.8, 1):
        source_counts = Counter(
            source for source, time in zip(sources, times) if time <= cutoff
        )
        expected = [
            300 * cutoff**2,
            300 * (1 - (1 - cutoff) ** 2),
            300 * max(2 * cutoff - 1, 0) ** 2,
            0,
        ]
        assert [source_counts[source] for source in "abcd"] == pytest.approx(
            expected, abs=0.51
        )


def test_mixing_is_deterministic_regardless_of_partitioning(spark, request):
    docs_df = documents(
        spark, EDGE_CASE_DOCUMENTS + [(n, "w " * n, None, "hot") for n in range(20, 60)]
    )
    first_run = queries.mix_by_curriculum(docs_df).training_set(docs_df).toArrow()
    assert first_run["position"].to_pylist() == list(range(1, len(first_run) + 1))
    request.getfixturevalue("as_if_large")
    assert (
        queries.mix_by_curriculum(docs_df.repartition(5))
        .training_set(docs_df)
        .toArrow()
        == first_run
    )
    sampled_rows = first_run.select(["doc_id", "text", "lang", "source"]).to_pylist()
    assert {tuple(row.values()) for row in sampled_rows} <= {
        row[:4] for row in collect_row_counts(docs_df)
    }


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="none of them negative"):
        mix_sources(
            documents(spark, [(1, "word", None, "a")]),
            create_schedules_df(spark, a=[1, -1]),
        )

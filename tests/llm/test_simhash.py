"""Test SimHash against a reference implementation and brute-force pairwise clustering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from rainledger.llm import queries, simhash
from rainledger.llm.components import connected_components
from tests.builders import collect_row_counts, make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_text,
    split_words,
)


def compute_reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_clusters_match_pairwise_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    fingerprints = [
        (doc["doc_id"], compute_reference_fingerprint(doc["text"])) for doc in docs
    ]
    clusters = group_by_hamming_distance([fp for _, fp in fingerprints], 3)

    def get_min_doc_id(fp):
        return min(
            (n for n, other in fingerprints if other in clusters[fp] and n is not None),
            default=None,
        )

    expected = Counter((n, f"{fp:016x}", get_min_doc_id(fp)) for n, fp in fingerprints)
    assert (
        collect_row_counts(queries.near_duplicates(spark, data_dir).drop("kept"))
        == expected
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_connect_fingerprints_within_hamming_distance(
    spark, monkeypatch, configure, distance
):
    monkeypatch.setattr(simhash, "ROWS_AT_ONCE", 500)
    monkeypatch.setattr(simhash, "LINKS_AT_ONCE", 20)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "333"})
    rng, fingerprints = random.Random(distance), set()
    for base in [
        0,
        2**64 - 1,
        *[12345] * 60,
        *(rng.getrandbits(64) for _ in range(150)),
    ]:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints |= {
            base - 2**63,
            (base ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
        }
    df = make_df(spark, {"fingerprint": "bigint"}, [(fp,) for fp in fingerprints])
    edges = collect_rows(simhash.find_near_duplicate_edges(df, distance))
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(25)]
        + [(100, n) for n in range(101, 160)]
        + [(201, 200)] * 2
    )
    labels = dict(
        collect_rows(
            connected_components(make_df(spark, {"a": "bigint", "b": "bigint"}, edges))
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert find_connected_components(
        labels, labels.items()
    ) == find_connected_components(nodes, edges)
    assert len(set(labels.values())) == 3


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, as_if_large):
    near_duplicates = [
        (100 + n, f"{generate_random_text(0, 4000)} word{n}") for n in range(12)
    ]
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS + near_duplicates)
    deduplicated_counts = collect_row_counts(simhash.drop_near_duplicates(docs_df))
    assert deduplicated_counts <= collect_row_counts(docs_df)
    assert Counter(row[0] for row in deduplicated_counts.elements()) == Counter(
        [1, 4, 5, 7, 8, 9, 10, 10, None, -3, 100]
    )

"""Test the forward algorithm against exhaustive segmentation, and accuracy on held-out texts."""

import math

import numpy as np
import pytest

from rainledger.llm import language_id, queries
from rainledger.llm.lattice import Lattice, build_trie
from tests.builders import collect_row_counts, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_random_text

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"aba", b"bb", b" abab", b"a b", b"  "]
WORDS = [b"a", b"abab", b"bbbabba", b"ababababb"]


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(WORDS, build_trie(PIECES))
    word_counts = np.array([3, 1, 2, 5])
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        segmentations = list(enumerate_segmentations(b" " + word))
        likelihoods.append(
            sum(probs[piece_ids].prod(axis=0) for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                count * probs[piece_ids, 0].prod() / likelihoods[-1][0],
            )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, :1]), word_counts) == pytest.approx(
        expected_counts
    )


def test_very_long_word_does_not_underflow():
    lattice = Lattice([b"a" * 20_000], build_trie(PIECES[:3]))
    assert lattice.log_likelihoods(np.log([[0.1]] * 3)).item() == pytest.approx(
        20_001 * math.log(0.1)
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


@pytest.fixture(scope="module")
def model(spark, pieces):
    alphabets = {"xx": "abcdefghij", "yy": "qrstuvwxyé", None: "klmnop"}
    rows = [
        (n, generate_random_text(n, 40, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for n in range(40)
    ]
    return language_id.fit(
        documents(spark, rows), pieces, documents_per_language=20, iterations=2
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = language_id.with_language(
        documents(spark, EDGE_CASE_DOCUMENTS), model
    )
    rows = collect_rows(predictions_df.select("doc_id", "language.*"))
    assert model.languages == ["xx", "yy"] and len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert {row[0] for row in rows if row[1:] == ("und", 0)} == {1, 2, 3, -3}
    assert {(8, "xx", 1), (9, "yy", 1), (None, "xx", 1)} <= set(rows)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_language_filter_returns_matching_rows_unchanged(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_random_text(99, 9)),
            (2, generate_random_text(99, 9, "qrstuv")),
            (3, "42"),
            (4, None),
        ],
    )
    assert collect_row_counts(
        language_id.filter_by_language(docs_df, model)
    ) == collect_row_counts(docs_df.where("doc_id < 3"))
    filtered_df = language_id.filter_by_language(docs_df, model, ["yy"])
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.where("doc_id = 2")
    )


def test_language_is_undetermined_without_training_labels(spark, pieces):
    docs_df = documents(spark, [(1, "some words")])
    predictions_df = language_id.with_language(
        docs_df, language_id.fit(docs_df, pieces)
    )
    assert collect_rows(predictions_df.select("language.*")) == [("und", 0)]

"""Test Kneser-Ney perplexity against a recursive reference, and quality filtering against labels."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col

from rainledger.llm import kneser_ney, ngrams, queries
from rainledger.llm.quality import classify_quality, sample_trusted_documents
from tests.builders import make_df, collect_rows
from tests.llm.conftest import LABELS_SCHEMA
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_text,
    split_words,
    write_corpus,
)


def compute_reference_perplexities(train_texts, eval_texts, order):
    def extract_ngrams(text):
        tokens = ["start"] * (order - 1) + split_words(text) + ["end"]
        return list(zip(*(tokens[offset:] for offset in range(order))))

    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text))
    counts_by_context = defaultdict(dict)
    discounts = {}
    for n in range(order, 0, -1):
        discounts[n] = [0, *kneser_ney.estimate_discounts(Counter(counts.values()))]
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)
    context_totals = {
        context: (
            sum(word_counts.values()),
            sum(discounts[len(context) + 1][min(c, 3)] for c in word_counts.values()),
        )
        for context, word_counts in counts_by_context.items()
    }

    def compute_prob(ngram):
        if not ngram:
            return 1 / (len(counts_by_context[()]) + 1)
        if ngram[:-1] not in context_totals:
            return compute_prob(ngram[1:])
        count, (total, backoff_mass) = (
            counts_by_context[ngram[:-1]].get(ngram[-1], 0),
            context_totals[ngram[:-1]],
        )
        return (
            count
            - discounts[len(ngram)][min(count, 3)]
            + backoff_mass * compute_prob(ngram[1:])
        ) / total

    context = extract_ngrams(train_texts[-1])[3][:-1]
    assert sum(
        compute_prob((*context, w)) for w in [*counts_by_context[()], "unseen"]
    ) == pytest.approx(1)
    return [
        math.exp(
            -sum(math.log(compute_prob(g)) for g in extract_ngrams(t))
            / len(extract_ngrams(t))
        )
        for t in eval_texts
    ]


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_recursive_reference(spark, as_if_large, monkeypatch, order):
    monkeypatch.setattr(ngrams, "BROADCAST_NGRAMS", 20)
    monkeypatch.setattr(ngrams, "INPUT_BYTES_PER_JOIN", 40)
    train_texts = [None, "", *(generate_random_text(n, 60, "abc") for n in range(40))]
    eval_texts = [text for _, text, *_ in EDGE_CASE_DOCUMENTS] + [
        generate_random_text(n, 30, "abcd") for n in range(35, 45)
    ]
    model = kneser_ney.fit(documents(spark, enumerate(train_texts)), order)
    result = sorted(
        collect_rows(model.perplexities(documents(spark, enumerate(eval_texts))))
    )
    assert [row[2] for row in result] == pytest.approx(
        compute_reference_perplexities(train_texts, eval_texts, order)
    )


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts({1: 8, 2: 4, 3: 2, 4: 1}) == (0.5, 1.25, 2)
    assert kneser_ney.estimate_discounts({1: 8, 3: 2}) == kneser_ney.FALLBACK_DISCOUNTS


def test_trusted_sample_includes_only_ids_consistently_labelled_good(spark):
    docs_df = documents(spark, [(n, "text") for n in range(7)])
    rows = [
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, 0),
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, rows)
    assert {
        row[0] for row in collect_rows(sample_trusted_documents(docs_df, labels_df))
    } == {0, 1, 5}
    assert sample_trusted_documents(docs_df, labels_df, max_documents=2).count() == 2


def test_perplexity_threshold_is_a_per_language_quantile(spark, odd_corpus):
    result = queries.document_quality(spark, odd_corpus).collect()
    assert len(result) == len(EDGE_CASE_DOCUMENTS)
    for row in result:
        lang_perplexities = sorted(
            other.perplexity for other in result if other.lang == row.lang
        )
        assert row.threshold == pytest.approx(
            lang_perplexities[math.ceil(0.9 * len(lang_perplexities)) - 1], rel=1.1e-3
        )
        assert row.keep == (row.perplexity <= row.threshold)


def test_drop_rate_per_language_matches_labelled_low_quality_rate(spark, tmp_path):
    # Synthetic texts: low- and high-quality documents use disjoint alphabets. "zz" has no labels.
    docs, labels, good_ids = [], [], set()
    for lang, num_bad in [("xx", 16), ("yy", 2), (None, 12), ("zz", 10)]:
        for index in range(40):
            doc_id, is_good = len(docs), index >= num_bad
            text = (
                generate_random_text(doc_id, 200, "a")
                if is_good
                else generate_random_text(doc_id, 5 + index, "uvwxyz")
            )
            docs.append((doc_id, text, lang, "a"))
            labels += [(doc_id, int(is_good), 0)] * (lang != "zz")
            good_ids |= {doc_id} if is_good else set()
    data_dir = write_corpus(
        tmp_path, documents=(DOCUMENTS, docs), labels=(LABELS_SCHEMA, labels)
    )
    result = queries.document_quality(spark, data_dir).collect()
    assert {row.doc_id for row in result if row.keep} == good_ids


def test_keeps_good_and_drops_most_bad_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    model = kneser_ney.fit(
        sample_trusted_documents(docs_df, labels_df.where(~is_held_out))
    )
    classified_df = classify_quality(docs_df, model).join(
        labels_df.where(is_held_out), "doc_id"
    )
    keep_rate_by_label = dict(
        collect_rows(classified_df.groupBy("quality").agg(avg(col("keep").cast("int"))))
    )
    assert keep_rate_by_label[1] > 0.95 and keep_rate_by_label[0] < 0.5

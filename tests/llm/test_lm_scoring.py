"""Test the attention model against a per-token reference, and the unigram baseline against SQL."""

import math
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rainledger.llm import attention, queries
from rainledger.llm.attention import ModelConfig
from rainledger.llm.lm_scoring import AttentionModel, _init_model
from rainledger.llm.rows import stored
from rainledger.llm.vocabulary import ID_TYPE, SubwordWordHasher, SubwordEncoder
from tests.builders import collect_rows
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, run_sql, split_words

EOS_TOKEN_ID = 7


@pytest.fixture
def model():
    config = ModelConfig(context=6, stride=4, width=4)
    normal = np.random.default_rng(1).normal
    initial_parameters = attention.init_parameters(config, 9, np.full(4, 0.25))
    parameters = {
        name: normal(0, 0.7, values.shape)
        for name, values in initial_parameters.items()
    }
    return AttentionModel(
        config, parameters, np.arange(1, 9), np.arange(8) // 2, np.log([0.3, 0.7] * 4)
    )


def pack_token_ids(*sequences):
    return pa.array([np.array(ids, ID_TYPE).tobytes() for ids in sequences])


def compute_next_token_probs(model, context):
    weights = model.parameters
    embeddings = weights["embedding"][model.row_of[context]]
    scores = (
        embeddings @ (embeddings[-1] @ weights["query"])
        + weights["distance_bias"][: len(context)][::-1]
    )
    attention_output = np.exp(scores) @ embeddings / np.exp(scores).sum()
    hidden = np.tanh(embeddings[-1] + attention_output @ weights["value"])
    exp_logits = np.exp(hidden @ weights["output"] + weights["output_bias"])
    return (exp_logits / exp_logits.sum())[model.class_of] * np.exp(model.log_share)


def test_sliding_windows_score_each_token_once_from_preceding_context(model):
    sequences = [
        np.random.default_rng(n).integers(0, EOS_TOKEN_ID, n)
        for n in (0, 1, 3, 4, 5, 8, 2000)
    ]
    expected = []
    for ids in sequences:
        tokens = [EOS_TOKEN_ID, *ids, EOS_TOKEN_ID]
        log_prob = 0
        for position in range(len(ids) + 1):
            window_start = max(position // 4 * 4 - 2, 0)
            probs = compute_next_token_probs(model, tokens[window_start : position + 1])
            assert probs.sum() == pytest.approx(1)
            log_prob += math.log10(probs[tokens[position + 1]])
        expected.append(log_prob)
    assert model.log10_probabilities(
        pack_token_ids(*sequences)
    ).to_pylist() == pytest.approx(expected)


@pytest.mark.parametrize("repeats", [1, 70])
def test_gradients_match_finite_differences(model, repeats):
    sequences = pack_token_ids([1, 2, 3, 4, 5, 6, 0, 1, 2] * repeats, [], [3, 3])
    ((embedding_rows, targets, loss_mask, _),) = model.windows(sequences)
    layer = attention.AttentionLayer(model.parameters, model.shape.stride)
    layer.gradients(embedding_rows[::-1], model.class_of[targets], loss_mask)
    gradients = layer.gradients(embedding_rows, model.class_of[targets], loss_mask)

    def compute_loss(name, delta):
        perturbed_model = replace(
            model, parameters={**model.parameters, name: model.parameters[name] + delta}
        )
        return -sum(
            perturbed_model.log10_probabilities(sequences).to_pylist()
        ) * math.log(10)

    assert list(gradients) == list(model.parameters)
    for name, gradient in gradients.items():
        perturbation = np.random.default_rng(2).normal(0, 1e-6, gradient.shape)
        expected = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert (gradient * perturbation).sum() == pytest.approx(expected, rel=1e-5)


def test_default_model_has_2000_distinct_embeddings_and_17_context_tokens():
    predecessor_counts = (
        np.random.default_rng(0).integers(1, 9, (2000, 128)).astype(float)
    )
    model = _init_model(predecessor_counts, ModelConfig())
    assert len(set(model.row_of)) == 2000

    (windows,) = model.windows(pa.array([np.arange(40, dtype=ID_TYPE).tobytes()]))
    assert windows.targets[2, 0] == 32
    assert list(windows.rows[2, :17]) == list(model.row_of[15:32])


def test_subword_ids_decode_to_lowercase_words(pieces):
    texts = [text for _, text, *_ in EDGE_CASE_DOCUMENTS] + ["<|endoftext|> a   b"]
    encode = SubwordEncoder(pieces)
    for text, ids in zip(texts, encode(pa.array(texts)).to_pylist()):
        decoded = b"".join(pieces[n] for n in np.frombuffer(ids, ID_TYPE))
        assert decoded == b"".join(b" " + word for word in split_words(text))
        assert encode(pa.array([text], pa.string())).to_pylist() == [ids]


def test_word_hashes_from_subword_ids_match_iff_words_match(pieces):
    texts = [text for _, text, *_ in EDGE_CASE_DOCUMENTS]
    texts += ["a\xa0\xa0 \xa0b a\xa0\xa0", "\xa0b ab ba"]
    texts += ["e" * 256, "é" * 257, "e" * 256 + " " + "x" * 999]
    hash_words = SubwordWordHasher(pieces)
    hash_by_word = {}
    # Each batch uses a new encoder and different neighbouring words, as separate Spark tasks would.
    for batch in (texts, texts[::-1], texts[-3:-2], [None], []):
        words = hash_words(SubwordEncoder(pieces)(pa.array(batch, pa.string())))
        assert words.counts.tolist() == [len(split_words(text)) for text in batch]
        for word, word_hash in zip(
            (w for text in batch for w in split_words(text)), words.hashes
        ):
            assert hash_by_word.setdefault(word, word_hash) == word_hash
    assert len(set(hash_by_word.values())) == len(hash_by_word)


@pytest.fixture(scope="module", params=["sample_dir", "odd_corpus"])
def scores(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, stored(queries.language_model_scores(spark, data_dir))


def test_baseline_matches_sql_and_every_text_is_scored(scores):
    data_dir, scores_df = scores
    docs = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    held_out_flags = [
        None if n is None else zlib.crc32(b"%d" % n) % 10 == 0
        for n in docs[0].to_pylist()
    ]
    expected = run_sql(
        queries.UNIGRAM_BASELINE_SQL,
        data_dir,
        documents=docs.append_column("held_out", [held_out_flags]),
    )
    assert_same_table(scores_df.drop("score", "n_subwords"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores_df.select("score"))
    )


@pytest.mark.parametrize("scores", ["sample_dir"], indirect=True)
def test_attention_model_outperforms_unigram_model_on_held_out_text(scores, pieces):
    data_dir, scores_df = scores
    texts = pq.read_table(f"{data_dir}/documents.parquet")["text"].combine_chunks()
    ids = np.frombuffer(b"".join(SubwordEncoder(pieces)(texts).to_pylist()), ID_TYPE)
    unigram_log_prob = np.log10(np.bincount(ids)[ids] / len(ids)).mean()
    held_out_log_prob = (
        scores_df.where("held_out")
        .selectExpr("sum(score) / sum(n_subwords)")
        .first()[0]
    )
    assert held_out_log_prob > 0.85 * unigram_log_prob

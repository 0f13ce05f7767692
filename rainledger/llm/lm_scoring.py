"""Train a small causal self-attention model on a corpus and use it to score whole texts.

The model uses a class-based softmax: P(token | context) = P(class | context) * P(token | class),
where the class is predicted by attention over the preceding tokens. Tokens with similar
predecessors share a class, which makes it cheap enough to train on and score every token.

Training uses local gradient descent with parameter averaging. Each round distributes a new subset
of the documents across tasks that start from the same weights, and Spark averages the results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    xxhash64,
)

from rainledger.llm import attention, batches
from rainledger.llm.attention import Parameters, ModelConfig
from rainledger.llm.vocabulary import ID_TYPE, SubwordEncoder
from rainledger.sources.sizes import repartition_for_parallelism

# (Percentage of documents, learning rate) per round. Short early rounds stabilise the weights
# before tasks can diverge.
TRAINING_SCHEDULE = ((5, 0.03), (15, 0.02), (30, 0.01), (50, 0.004))
# A task with fewer tokens than this makes too little progress between averaging steps.
MIN_TASK_TOKENS = 500_000
WINDOWS_PER_STEP = 192
WINDOWS_SCORED_AT_ONCE = 512

PSEUDO_COUNT = 0.1
# Number of buckets for the preceding-token counts used as clustering features.
PREDECESSOR_GROUPS = 128
CLUSTERING_PASSES = 10


class Windows(NamedTuple):
    """A batch of overlapping windows. Each token is an unmasked target in exactly one window."""

    rows: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    texts: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model weights, plus each token id's embedding row, class and within-class log probability.

    The last id is the end-of-sequence (EOS) token, also used as input to predict the first token.
    """

    shape: ModelConfig
    parameters: Parameters
    row_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    def log10_probabilities(self, packed_ids: pa.Array) -> pa.Array:
        totals = np.zeros(len(packed_ids))
        layer = attention.AttentionLayer(self.parameters, self.shape.stride)
        for inputs, targets, target_mask, text_indices in self.windows(packed_ids):
            class_log_probs = layer.log_probabilities(
                inputs, self.class_of.take(targets)
            )
            token_log_probs = class_log_probs + self.log_share.take(targets)
            np.add.at(
                totals,
                text_indices,
                np.einsum("wt,wt->w", token_log_probs, target_mask),
            )
        return pa.array(totals / math.log(10))

    def windows(
        self, packed_ids: pa.Array, to_train: bool = False
    ) -> Iterator[Windows]:
        """Yield batches of sliding windows over the texts, shuffled if ``to_train`` is set."""
        context = self.shape.context
        stride = self.shape.stride
        sequences = packed_ids.to_pylist()
        lengths = np.array([len(ids) // ID_TYPE.itemsize for ids in sequences])
        windows_per_text = lengths // stride + 1
        padded_lengths = windows_per_text * stride + context - stride + 1
        starts = batches.lengths_to_offsets(padded_lengths)

        eos = np.array(len(self.row_of) - 1, ID_TYPE).tobytes()
        left_pad = context - stride + 1
        padded = (
            eos * left_pad + ids + eos * n
            for ids, n in zip(sequences, padded_lengths - left_pad - lengths)
        )
        stream = np.frombuffer(b"".join(padded), ID_TYPE)
        token_starts = starts + left_pad
        embedding_rows = self.row_of.astype(np.int32).take(stream)
        embedding_rows[starts[:, None] + np.arange(context - stride)] = (
            attention.PADDING_ROW
        )

        inputs = np.lib.stride_tricks.sliding_window_view(embedding_rows, context)
        targets = np.lib.stride_tricks.sliding_window_view(stream, stride)
        text_indices = batches.lengths_to_parent_indices(windows_per_text)
        offsets = batches.ranges(0, windows_per_text) * stride
        if to_train:
            order = np.random.default_rng(0).permutation(len(text_indices))
            text_indices = text_indices[order]
            offsets = offsets[order]
        all_windows = (
            inputs[starts[text_indices] + offsets],
            targets[token_starts[text_indices] + offsets],
            np.tri(stride, dtype=bool).take(
                lengths[text_indices] - offsets, axis=0, mode="clip"
            ),
            text_indices,
        )
        batch_size = WINDOWS_PER_STEP if to_train else WINDOWS_SCORED_AT_ONCE
        for start in range(0, len(text_indices), batch_size):
            yield Windows(*(array[start : start + batch_size] for array in all_windows))


def with_token_ids(docs: DataFrame, pieces: Sequence[bytes]) -> DataFrame:
    """Add ``token_ids``, the packed subword ids of ``text``. Materialize it before training."""
    broadcast_pieces = docs.sparkSession.sparkContext.broadcast(pieces)
    text = make_valid_utf8("text")
    token_ids = batches.map_chunks(
        text, lambda: SubwordEncoder(broadcast_pieces.value), "binary"
    )
    return repartition_for_parallelism(docs).withColumn("token_ids", token_ids)


def train(
    encoded_df: DataFrame, vocabulary_size: int, config: ModelConfig = ModelConfig()
) -> AttentionModel:
    """Train for one epoch over ``token_ids``. Empty input gives a near-uniform model.

    The weights depend slightly on how the rows are laid out in files.
    """
    token_ids_df = encoded_df.select("token_ids")
    predecessor_counts = _count_predecessors(token_ids_df, vocabulary_size)
    model = _init_model(predecessor_counts, config)
    num_tokens = predecessor_counts.sum()
    hash_bucket = pmod(xxhash64("token_ids"), lit(100))
    start = 0
    for percentage, learning_rate in TRAINING_SCHEDULE:
        num_partitions = max(1, int(num_tokens * percentage / 100 / MIN_TASK_TOKENS))
        round_df = token_ids_df.where(
            hash_bucket.between(start, start + percentage - 1)
        ).coalesce(num_partitions)
        model = replace(model, parameters=_train_round(round_df, model, learning_rate))
        start += percentage
    return model


def with_scores(encoded_df: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score`` (the log10 probability of ``token_ids`` followed by EOS) and ``n_subwords``.

    Empty text is scored as a single EOS token.
    """
    token_ids = col("token_ids")
    return encoded_df.withColumns(
        {
            "score": batches.map_chunks(
                token_ids, lambda: model.log10_probabilities, "double"
            ),
            "n_subwords": (length(token_ids) / ID_TYPE.itemsize + 1).cast("long"),
        }
    )


def _train_round(
    token_ids_df: DataFrame, model: AttentionModel, learning_rate: float
) -> Parameters:
    def train_partition(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        adam = attention.Adam(model.parameters, learning_rate)
        num_tokens = 0
        layer = attention.AttentionLayer(adam.parameters, model.shape.stride)
        for packed_ids in batches.iter_first_column_chunks(task_batches):
            for inputs, targets, target_mask, _ in model.windows(
                packed_ids, to_train=True
            ):
                adam.step(
                    layer.gradients(inputs, model.class_of.take(targets), target_mask)
                )
                num_tokens += np.count_nonzero(target_mask)
        if num_tokens:
            yield pa.record_batch({"tokens": [num_tokens], "weights": [adam.vector]})

    averaged_weights = (
        token_ids_df.mapInArrow(train_partition, "tokens long, weights array<float>")
        .select("tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg((F.sum(col("weight") * col("tokens")) / F.sum("tokens")).alias("weight"))
        .toArrow()
    )
    flat_parameters = attention.flatten(model.parameters)
    flat_parameters[averaged_weights["place"].to_numpy()] = averaged_weights[
        "weight"
    ].to_numpy()
    return attention.unflatten(flat_parameters, model.parameters)


def _count_predecessors(token_ids_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count (token, predecessor group) pairs. The result size is bounded by the vocabulary."""
    eos = np.array(vocabulary_size, ID_TYPE).tobytes()

    def count_partition(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed_ids in batches.iter_first_column_chunks(task_batches):
            concatenated = eos.join([b"", *packed_ids.to_pylist(), b""])
            stream = np.frombuffer(concatenated, ID_TYPE).astype(np.int32)
            flat_indices = (
                stream[1:] * PREDECESSOR_GROUPS + stream[:-1] % PREDECESSOR_GROUPS
            )
            yield pa.record_batch(
                list(np.unique(flat_indices, return_counts=True)), ["cell", "count"]
            )

    sparse_counts = (
        token_ids_df.mapInArrow(count_partition, "cell int, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((vocabulary_size + 1, PREDECESSOR_GROUPS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return counts


def _init_model(predecessor_counts: np.ndarray, config: ModelConfig) -> AttentionModel:
    token_counts = predecessor_counts.sum(axis=1)
    observed_ids = np.argsort(-token_counts, kind="stable")[
        : np.count_nonzero(token_counts)
    ]
    cluster_labels = np.full(len(token_counts), -1)
    cluster_labels[observed_ids] = _cluster(
        predecessor_counts[observed_ids], config.classes - 1
    )
    _, token_to_class = np.unique(cluster_labels, return_inverse=True)
    class_counts = np.bincount(token_to_class, token_counts + PSEUDO_COUNT)

    # Frequent tokens get a dedicated embedding; the rest share their class embedding.
    token_to_row = 1 + token_to_class
    frequent_ids = observed_ids[: config.embedded_tokens]
    token_to_row[frequent_ids] = 1 + len(class_counts) + np.arange(len(frequent_ids))
    class_priors = class_counts / class_counts.sum()
    parameters = attention.init_parameters(config, token_to_row.max() + 1, class_priors)
    within_class_log_probs = np.log(
        (token_counts + PSEUDO_COUNT) / class_counts[token_to_class]
    )
    return AttentionModel(
        config, parameters, token_to_row, token_to_class, within_class_log_probs
    )


def _cluster(counts: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster count vectors by multinomial likelihood, seeding centroids from the first rows."""
    centroids = counts[:num_clusters]
    labels = np.zeros(len(counts), int)
    for _ in range(CLUSTERING_PASSES if len(counts) else 0):
        smoothed = centroids + PSEUDO_COUNT
        labels = (
            counts @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        centroids = np.eye(len(centroids))[labels].T @ counts
    return labels

"""Count word n-grams and sum n-gram weights per document.

A text is tokenized into its lower-cased words plus one end marker. Start markers pad the context
of the first tokens. Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rainledger.llm import batches, bloom
from rainledger.llm.rows import stored
from rainledger.llm.words import (
    END_MARK,
    START_MARK,
    HashedWords,
    hash_all,
    hashed_words,
    ngram_hashes,
)
from rainledger.sources.sizes import input_bytes, repartition_for_parallelism

# Approximate number of most frequent n-grams whose weights are broadcast (4 MiB).
BROADCAST_NGRAMS = 2**18
# Each join group holds one shard of the weights and the keys from a bounded amount of input. For a
# larger corpus each shard is replicated, and every replica serves a subset of the documents.
MIN_SHARDS, NGRAMS_PER_SHARD = 16, 2**18
INPUT_BYTES_PER_JOIN = 32 * 2**20

_UNKNOWN_SIZE = 2**62
_PART = "document struct<id long, row long>, n_tokens long, n_matches long, weight_sum double"


class WordSource(NamedTuple):
    """The column that holds the documents' words, and the function that hashes them."""

    column: str = "text"
    read: Callable[[pa.Array], HashedWords] = hashed_words


def word_columns(order: int) -> list[str]:
    """Return an n-gram's word column names. The last is always ``w0``, the previous ``w1``."""
    return [f"w{lag}" for lag in reversed(range(order))]


def count_ngrams(
    docs: DataFrame, order: int, source: WordSource = WordSource()
) -> DataFrame:
    """Return the word hashes and ``count`` of each n-gram in the documents."""
    columns = word_columns(order)

    def count_partition(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in batches.iter_first_column_chunks(task_batches):
            stream, positions = _token_stream(source.read(texts), order)
            words = [
                stream.view(np.int64)[positions - lag] for lag in reversed(range(order))
            ]
            # Only pre-aggregate unigrams; longer n-grams repeat too rarely within a chunk.
            if order == 1:
                arrays = list(np.unique(words[0], return_counts=True))
            else:
                arrays = [*words, np.ones(len(positions), np.int64)]
            yield pa.record_batch(arrays, [*columns, "count"])

    schema = ", ".join(f"{name} long" for name in [*columns, "count"])
    partial_counts = repartition_for_parallelism(docs.select(source.column)).mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy(*columns).agg(F.sum("count").alias("count"))


def sum_weights(
    docs: DataFrame,
    weights: DataFrame,
    order: int,
    passthrough_columns: Sequence[Column | str],
    source: WordSource = WordSource(),
) -> DataFrame:
    """Sum the weights of all n-grams of up to ``order`` tokens in each document.

    ``weights`` has one row per n-gram: its hash ``key``, ``weight`` and ``count``. The most
    frequent n-grams, which would be hot keys in a join, are broadcast and looked up map-side. The
    rest are joined per shard: each chunk of texts sends one row of keys to each shard, which
    produces a partial sum per document. Returns ``passthrough_columns``, ``n_tokens``,
    ``n_matches`` and ``weight_sum``.
    """
    n_shards = max(MIN_SHARDS, math.ceil(weights.count() / NGRAMS_PER_SHARD))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = input_bytes(docs)
    n_replicas = (
        n_bytes // (n_shards * INPUT_BYTES_PER_JOIN) + 1
        if n_bytes < _UNKNOWN_SIZE
        else n_partitions
    )
    # Replication cost grows with the corpus, so repartition to spread it across all tasks.
    sharded = (
        weights.repartition(n_partitions, "key") if n_replicas > 1 else weights
    ).select(
        pmod("key", lit(n_shards)).alias("shard"),
        explode(sequence(lit(0).cast("long"), lit(n_replicas - 1))).alias("replica"),
        "key",
        "weight",
    )
    hashes = xxhash64("doc_id").alias("id"), xxhash64("doc_id", source.column).alias(
        "row"
    )
    doc_key = struct(*hashes).alias("document")
    join_keys = ["shard", "replica"]
    texts = repartition_for_parallelism(docs.select(source.column, doc_key))
    requests = _build_lookup_requests(
        texts, source, weights, order, n_shards, n_replicas
    )
    partials = (
        requests.groupBy(join_keys)
        .cogroup(sharded.groupBy(join_keys))
        .applyInArrow(_resolve_lookup_requests, _PART)
    )

    # Duplicate rows send identical requests, so divide by the number of copies. Each copy reports
    # its token count to exactly one shard.
    n_copies = "count_if(n_tokens > 0)"
    sums = partials.groupBy("document").agg(
        expr(f"sum(n_tokens) div {n_copies} as n_tokens"),
        expr(f"sum(n_matches) div {n_copies} as n_matches"),
        expr(f"sum(weight_sum) / {n_copies} as weight_sum"),
    )
    return (
        docs.select(*passthrough_columns, doc_key)
        .join(stored(sums), "document")
        .drop("document")
    )


def _select_frequent_ngrams(weights: DataFrame) -> DataFrame:
    """Select about ``BROADCAST_NGRAMS`` top n-grams by histogram, avoiding a single-task top-k."""
    count_bin = ceil(8 * log2("count"))
    remaining = BROADCAST_NGRAMS
    for cutoff, n_rows in sorted(
        weights.groupBy(count_bin).count().collect(), reverse=True
    ):
        if n_rows > remaining:
            is_sampled = pmod(xxhash64("key"), lit(n_rows)) < remaining
            return weights.where(
                (count_bin > cutoff) | (count_bin == cutoff) & is_sampled
            )
        remaining -= n_rows
    return weights


def _build_lookup_requests(
    texts: DataFrame,
    source: WordSource,
    weights: DataFrame,
    order: int,
    n_shards: int,
    n_replicas: int,
) -> DataFrame:
    """Build one row per chunk and shard replica, with the keys to look up and their documents."""
    frequent = _select_frequent_ngrams(weights).select("key", "weight").toArrow()
    arrays = frequent["key"].to_numpy(), frequent["weight"].to_numpy()
    arrays += (bloom.build_filter(weights, "key"),)
    broadcast_arrays = texts.sparkSession.sparkContext.broadcast(arrays)

    def build_requests(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_keys, frequent_weights, bloom_filter = broadcast_arrays.value
        index = pd.Index(frequent_keys)
        for batch in task_batches:
            pending = batch["document"]
            for words in map(source.read, batches.iter_chunks(batch[source.column])):
                documents = pending[: len(words.counts)]
                pending = pending[len(words.counts) :]
                keys, doc_indices = _find_candidate_ngrams(words, order, bloom_filter)
                found, *sums = _lookup_weights(
                    keys, doc_indices, len(documents), index, frequent_weights
                )
                local_totals = (words.counts + 1, *sums)
                yield _partition_by_shard(
                    documents,
                    local_totals,
                    keys[~found],
                    doc_indices[~found],
                    n_shards,
                    n_replicas,
                )

    parts_type = f"array<struct<{_PART}, n_keys long>>"
    return texts.mapInArrow(
        build_requests,
        f"shard long, replica long, parts {parts_type}, keys array<long>",
    )


def _partition_by_shard(
    documents: pa.StructArray,
    local_totals: Sequence[np.ndarray],
    keys: np.ndarray,
    doc_indices: np.ndarray,
    n_shards: int,
    n_replicas: int,
) -> pa.RecordBatch:
    """Partition unresolved keys by shard, attaching ``local_totals`` to one part per document."""
    row_hashes = documents.field("row").to_numpy()
    n_docs = len(documents)
    # Routing depends only on the document, so a retried task partitions it the same way.
    replica_start = row_hashes // n_shards % n_replicas * n_shards
    key_part_ids = (replica_start[doc_indices] + keys % n_shards) * n_docs + doc_indices
    primary_part_ids = (replica_start + row_hashes % n_shards) * n_docs + np.arange(
        n_docs
    )
    part_ids, counts = np.unique(
        np.append(key_part_ids, primary_part_ids), return_counts=True
    )
    group_ids, part_group_indices = np.unique(part_ids // n_docs, return_inverse=True)
    part_doc_indices = part_ids % n_docs
    is_primary = part_ids == primary_part_ids[part_doc_indices]
    n_tokens, n_matches, sums = (
        values[part_doc_indices] * is_primary for values in local_totals
    )
    parts = batches.to_struct_array(
        document=documents.take(part_doc_indices),
        n_tokens=n_tokens,
        n_matches=n_matches,
        weight_sum=sums,
        n_keys=counts - is_primary,
    )
    key_group_indices = np.repeat(part_group_indices, counts - is_primary)
    return pa.record_batch(
        {
            "shard": group_ids % n_shards,
            "replica": group_ids // n_shards,
            "parts": batches.to_list_array(parts, part_group_indices, len(group_ids)),
            "keys": batches.to_list_array(
                keys[np.argsort(key_part_ids)], key_group_indices, len(group_ids)
            ),
        }
    )


def _resolve_lookup_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
    documents, *stat_columns = pc.list_flatten(requests["parts"]).flatten()
    n_tokens, n_matches, sums, n_keys = (column.to_numpy() for column in stat_columns)
    _, shard_matches, shard_sums = _lookup_weights(
        pc.list_flatten(requests["keys"]).to_numpy(),
        batches.lengths_to_parent_indices(n_keys),
        len(documents),
        pd.Index(shard["key"].to_numpy()),
        shard["weight"].to_numpy(),
    )
    names = ["document", "n_tokens", "n_matches", "weight_sum"]
    return pa.table(
        [documents, n_tokens, n_matches + shard_matches, sums + shard_sums], names
    )


def _lookup_weights(
    keys: np.ndarray,
    doc_indices: np.ndarray,
    size: int,
    index: pd.Index,
    weights: np.ndarray,
):
    """Return a mask of the keys in ``index``, and each document's match count and weight sum."""
    positions = index.get_indexer(keys)
    found = positions >= 0
    sums = np.bincount(doc_indices[found], weights[positions[found]], size).astype(
        float
    )
    return found, np.bincount(doc_indices[found], minlength=size), sums


def _find_candidate_ngrams(
    words: HashedWords, order: int, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams that pass the Bloom filter, and their document indices.

    An n-gram is only tested if its shorter suffix passed.
    """
    stream, positions = _token_stream(words, order)
    doc_indices = batches.lengths_to_parent_indices(words.counts + 1)
    candidates = []
    for lag in range(order):
        keys = ngram_hashes(stream, lag + 1)[positions - lag]
        hits = np.flatnonzero(bloom.may_contain(bloom_filter, keys))
        positions = positions[hits]
        doc_indices = doc_indices[hits]
        candidates.append((keys[hits].view(np.int64), doc_indices))
    return tuple(map(np.concatenate, zip(*candidates)))


def _token_stream(words: HashedWords, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts' hashes, padded with start and end markers, and the token positions."""
    start_mark, end_mark = hash_all([START_MARK, END_MARK])
    offsets = batches.lengths_to_offsets(words.counts + order) + order - 1
    stream = np.full((words.counts + order).sum(), start_mark)
    stream[batches.ranges(offsets, words.counts)] = words.hashes
    stream[offsets + words.counts] = end_mark
    return stream, batches.ranges(offsets, words.counts + 1)

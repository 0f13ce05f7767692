"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints are within distance d if and only if the Hamming ball of radius ceil(d / 2)
around one (the wide ball) intersects the ball of radius floor(d / 2) around the other (the
narrow ball). Each distinct fingerprint is expanded into the bit-flip variants in its ball,
which are bucketed so that equal variants collide.

A variant's bucket is the XOR of its bit slices, so flipping one bit of the variant flips one bit
of the bucket. The 2,081 variants within two bits of a fingerprint thus fall into 137 of 65,536
buckets. Only one row per fingerprint and bucket is shuffled; variants are generated afterwards.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode,
    shiftrightunsigned,
)

from rainledger.llm import batches
from rainledger.llm.components import connected_components, spanning_stars
from rainledger.llm.rows import row_key, stored, drop_by_row_key, deduplicate_by_row_key
from rainledger.llm.words import hash_all
from rainledger.operators.joins import hot_key_finder_from_counts, lookup_join
from rainledger.sources.sizes import repartition_for_parallelism

MIN_BUCKET_BITS = 16
# Approximate maximum number of fingerprints per home bucket; the bucket count scales to fit.
FINGERPRINTS_PER_BUCKET = 2**11
# Batch sizes that bound task memory: shingles counted, rows expanded and edges buffered.
SHINGLES_AT_ONCE = 2**16
ROWS_AT_ONCE = 2**15
LINKS_AT_ONCE = 2**20


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
):
    """Return ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    A group is a connected component whose edges join fingerprints at most ``max_distance`` bits
    apart. Its id is its smallest ``doc_id``, with nulls last. ``kept`` flags that document and
    any exact duplicates of its row. Texts without words share the fingerprint 0.
    """
    texts = repartition_for_parallelism(docs.select("doc_id", "text"))
    rows = stored(
        texts.select(row_key(), fingerprint("text", shingle_words).alias("fingerprint"))
    )
    fingerprints = stored(
        rows.groupBy("fingerprint").agg(
            F.min("row_key").alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    members = stored(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = members.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_keys = lookup_join(
        members, min_keys, ["component"], spread_by=["fingerprint"]
    )

    # Look up only fingerprints with near or exact duplicates; other rows use their own key.
    duplicates = fingerprints.where(col("rows") > 1).select("fingerprint", "first")
    lookup = (
        canonical_keys.select("fingerprint", "keeper")
        .union(duplicates)
        .groupBy("fingerprint")
    )
    hot_keys = hot_key_finder_from_counts(fingerprints, ["fingerprint"], "rows")
    grouped = lookup_join(
        rows,
        lookup.agg(F.min("keeper").alias("keeper")),
        ["fingerprint"],
        ["row_key"],
        hot=hot_keys,
    )
    canonical_key = coalesce("keeper", "row_key")
    return grouped.select(
        "row_key.doc_id",
        "row_key",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("row_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
):
    """Keep exactly one row per group of :func:`find_near_duplicate_groups`, with all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = stored(groups.where("not kept").select("row_key").distinct())
    return drop_by_row_key(deduplicate_by_row_key(docs, groups), duplicate_keys)


def fingerprint(column: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are built
    from lower-cased words and are not deduplicated. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """

    def hash_text(text: bytes | None) -> int:
        words = (text or b"").lower().split()
        width = min(shingle_words, len(words))
        hashes = hash_all(
            map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLES_AT_ONCE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return batches.map_chunks(col(column).cast("binary"), lambda: hash_batch, "long")


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between near-duplicates among distinct ``fingerprint`` values.

    All fingerprints that share a variant are linked to one fingerprint whose narrow ball contains
    it. This preserves the connected components without generating every pair within a group.
    """
    required_bits = math.ceil(
        math.log2(fingerprints_df.count() / FINGERPRINTS_PER_BUCKET + 1)
    )
    ball = _HammingBall(max_distance, max(MIN_BUCKET_BITS, required_bits))

    def find_partition_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = np.empty((2, 0), np.int64)
        for fingerprints, routes in _rebatch_by_bucket(record_batches):
            for pairs in ball.verified_pairs(fingerprints, routes):
                edges = np.stack(spanning_stars(*np.hstack([edges, pairs])))
                if edges.shape[1] > LINKS_AT_ONCE:
                    yield pa.record_batch(list(edges), ["a", "b"])
                    edges = edges[:, :0]
        yield pa.record_batch(list(edges), ["a", "b"])

    bucket = ball.home_bucket().bitwiseXOR(col("step")).alias("bucket")
    return (
        repartition_for_parallelism(fingerprints_df.select("fingerprint"))
        .select(
            "fingerprint", posexplode(lit(ball.bucket_steps)).alias("route", "step")
        )
        .select(bucket, "fingerprint", "route")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_partition_edges, "a long, b long")
    )


class _HammingBall:
    """Bit masks of a wide Hamming ball. Masks with the same bucket XOR delta form one route."""

    def __init__(self, max_distance: int, bucket_bits: int):
        self._max_distance = max_distance
        self._bucket_bits = bucket_bits
        routes = defaultdict(list)
        for num_flips in range(math.ceil(max_distance / 2) + 1):
            for bits in combinations(range(64), num_flips):
                bucket_delta = reduce(xor, (1 << bit % bucket_bits for bit in bits), 0)
                routes[bucket_delta].append(sum(1 << bit for bit in bits))
        self.bucket_steps = list(routes)
        self._masks = np.array(
            [m for masks in routes.values() for m in masks], np.uint64
        )
        # Within a route, the masks of the narrow ball come first.
        self._wide = np.array([len(masks) for masks in routes.values()])
        self._starts = batches.lengths_to_offsets(self._wide)
        is_narrow = np.bitwise_count(self._masks) <= max_distance // 2
        self._narrow = np.add.reduceat(is_narrow, self._starts, dtype=int)

    def home_bucket(self) -> Column:
        slices = (
            shiftrightunsigned("fingerprint", i)
            for i in range(0, 64, self._bucket_bits)
        )
        return (
            reduce(Column.bitwiseXOR, slices)
            .bitwiseAND(2**self._bucket_bits - 1)
            .cast("int")
        )

    def verified_pairs(
        self, fingerprints: np.ndarray, routes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield 2 x N arrays of distinct colliding pairs within the maximum Hamming distance.

        The input must consist of complete buckets.
        """
        variants, sources = self._variants(fingerprints, routes, self._narrow)
        variants, first_indices = np.unique(variants, return_index=True)
        variant_index = pd.Index(variants)
        representatives = sources[first_indices]
        for start in range(0, len(routes), ROWS_AT_ONCE):
            chunk = slice(start, start + ROWS_AT_ONCE)
            variants, sources = self._variants(
                fingerprints[chunk], routes[chunk], self._wide
            )
            positions = variant_index.get_indexer(variants)
            pairs = np.stack(
                [sources[positions >= 0], representatives[positions[positions >= 0]]]
            )
            pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            yield pairs[:, distances <= self._max_distance]

    def _variants(
        self, fingerprints: np.ndarray, routes: np.ndarray, sizes: np.ndarray
    ):
        sources = np.repeat(fingerprints, sizes[routes])
        masks = self._masks[batches.ranges(self._starts[routes], sizes[routes])]
        return sources ^ masks.view(np.int64), sources


def _rebatch_by_bucket(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield (fingerprints, routes) batches from bucket-sorted rows without splitting a bucket."""
    pending = np.empty((3, 0), np.int64)
    for batch in record_batches:
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(pending[0], pending[0, -1])
        if last_bucket_start >= ROWS_AT_ONCE:
            yield pending[1:, :last_bucket_start]
            pending = pending[:, last_bucket_start:]
    yield pending[1:]

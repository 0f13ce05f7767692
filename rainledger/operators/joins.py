"""Many-to-one lookup joins that handle data skew by broadcasting or salting hot keys."""

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property, reduce
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from rainledger.sources.sizes import ROW_WEIGHT, fits_broadcast, some_files

# A key with more than HOT_KEY_ROWS rows is split into salt buckets of about ROWS_PER_PIECE rows.
# On very large tables the buckets grow, capping replicated lookup rows at about MAX_PIECES in total.
HOT_KEY_ROWS = 20_000
ROWS_PER_PIECE = 2_000
MAX_PIECES = 500_000
# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Hot key estimation samples PROBE_FRACTION of the rows from PROBE_BYTES of the input.
PROBE_FRACTION = 0.01
PROBE_BYTES = 256 * 2**30
# Number of 64-bit words in the join key bitmap, regardless of table size.
BITMAP_WORDS = 2**20

# Salt bucket counts by hot key hash, and a callable that returns them for given key columns.
SaltCounts = Mapping[int, int]
HotKeyFinder = Callable[[Sequence[str]], SaltCounts]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
    null_safe: bool = False,
    hot: HotKeyFinder | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per key.

    The lookup is broadcast if its inputs fit the broadcast threshold. Otherwise it is shuffled,
    and hot keys in ``rows`` are salted: their rows are distributed across salt buckets by a hash
    of ``spread_by``, and only their lookup rows are replicated. The hash is deterministic, so a
    retried task assigns the same salts. The choice of hot keys never affects the result.

    ``how`` is 'left', 'inner' or 'left_semi'. With ``null_safe``, null matches null. ``hot``
    overrides hot key estimation; pass it whenever sampling ``rows`` would recompute a join.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return _join(rows, broadcast(lookup), keys, how, null_safe)
    salt_counts = hot(keys) if hot else estimate_hot_keys(rows, keys)
    if not salt_counts:
        return _join(rows, lookup, keys, how, null_safe)

    salt_counts_arrow = pa.table(
        {"_key_hash": list(salt_counts), "_pieces": list(salt_counts.values())}
    )
    salt_counts_df = broadcast(rows.sparkSession.createDataFrame(salt_counts_arrow))
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            salt_counts_df, key_hash(keys) == col("_key_hash"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_pieces")

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_buckets))
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return _join(salted_rows, salted_lookup, [*keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def unsalted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run :func:`lookup_join` without salting, for join keys that cannot be skewed."""
    return lookup_join(rows, lookup, keys, [], how, hot=lambda _: {})


def prefilter_lookup(
    lookup: DataFrame, lookup_keys: Sequence[str], rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``lookup`` before the shuffle, keeping every row referenced by ``rows``.

    The keys of ``rows`` are hashed into a bounded bitmap (a single-hash Bloom filter), which is
    broadcast. False positives increase as it fills. Key types must match on both sides.
    """
    if fits_broadcast(lookup):
        return lookup

    def get_bitmap_position(columns: Sequence[str]) -> tuple[Column, Column]:
        hashed = xxhash64(*columns)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
        )
        return shiftrightunsigned(hashed, 6) % BITMAP_WORDS, bit_mask

    word_index, bit_mask = get_bitmap_position(keys)
    bitmap = rows.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = get_bitmap_position(lookup_keys)
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return lookup.join(broadcast(bitmap), is_set, "left_semi")


class HotKeyEstimator:
    """Estimate the hot keys of a scanned table for any number of joins in one Spark job.

    The job runs lazily on first use. It reads only the key columns and, for a large table, only
    a subset of files. Call the estimator with one of its ``key_sets`` to get that join's salt counts.
    """

    def __init__(self, table: DataFrame, *key_sets: Sequence[str]):
        self.table = table
        self._key_sets = [(), *map(tuple, key_sets)]

    def __call__(self, keys: Sequence[str]) -> SaltCounts:
        return compute_salt_counts(self.rows(keys))

    def rows(self, keys: Sequence[str]) -> dict[int, float]:
        """Return each hot key's estimated row count in the full table, keyed by :func:`key_hash`."""
        key_set_index = self._key_sets.index(tuple(keys))
        return {
            row.key_hash: row.rows
            for row in self._heaviest
            if row.key_set == key_set_index
        }

    def shares(self, keys: Sequence[str]) -> dict[int, float]:
        total_rows = sum(self.rows(()).values())
        return {
            key: row_count / total_rows for key, row_count in self.rows(keys).items()
        }

    @cached_property
    def _heaviest(self) -> list[Row]:
        return _filter_and_sort_hot_keys(
            some_files(self.table, PROBE_BYTES)
            .select(array(*map(key_hash, self._key_sets)).alias("hashes"), ROW_WEIGHT)
            .sample(PROBE_FRACTION, seed=0)
            .select(posexplode("hashes").alias("key_set", "key_hash"), ROW_WEIGHT)
            .groupBy("key_set", "key_hash")
            .agg((F.sum(ROW_WEIGHT) / PROBE_FRACTION).alias("rows"))
        ).take(MAX_HOT_KEYS * len(self._key_sets))


def estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> SaltCounts:
    return HotKeyEstimator(rows, keys)(keys)


def hot_key_finder_from_counts(
    key_counts: DataFrame, keys: Sequence[str], size: str
) -> HotKeyFinder:
    """Build a hot key finder from precomputed row counts per key."""
    hash_counts = key_counts.select(key_hash(keys), col(size).alias("rows"))
    get_salt_counts = cache(
        lambda: compute_salt_counts(
            dict(_filter_and_sort_hot_keys(hash_counts).take(MAX_HOT_KEYS))
        )
    )
    return lambda _: get_salt_counts()


def key_hash(keys: Sequence[str]) -> Column:
    """XOR the column hashes, so a composite key's hash can be derived from its components' hashes."""
    return reduce(Column.bitwiseXOR, map(xxhash64, keys), lit(0).cast("long"))


def compute_salt_counts(rows_by_key: Mapping[int, float]) -> SaltCounts:
    hot_keys = heapq.nlargest(MAX_HOT_KEYS, rows_by_key.items(), key=itemgetter(1))
    hot_keys = [
        (key, row_count) for key, row_count in hot_keys if row_count > HOT_KEY_ROWS
    ]
    rows_per_bucket = max(
        ROWS_PER_PIECE, sum(row_count for _, row_count in hot_keys) / MAX_PIECES
    )
    return {key: math.ceil(row_count / rows_per_bucket) for key, row_count in hot_keys}


def estimate_hot_key_pairs(
    rows: Mapping[int, float], shares: Mapping[int, float]
) -> SaltCounts:
    """Estimate salt counts for a two-column key from one column's row counts and the other's shares."""
    sorted_shares = sorted(shares.items(), key=itemgetter(1), reverse=True)
    pair_counts = {}
    for left_hash, count in rows.items():
        for right_hash, share in sorted_shares:
            if count * share <= HOT_KEY_ROWS:
                break
            pair_counts[left_hash ^ right_hash] = count * share
    return compute_salt_counts(pair_counts)


def _filter_and_sort_hot_keys(key_counts: DataFrame) -> DataFrame:
    return key_counts.where(col("rows") > HOT_KEY_ROWS).orderBy(desc("rows"))


def salt_columns_for_duplicates(id_column: str) -> list[Column | str]:
    """Return ``spread_by`` columns that salt duplicate rows from different input splits independently."""
    return [id_column, spark_partition_id()]


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool
):
    if not null_safe:
        return left.join(right, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )

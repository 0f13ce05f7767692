"""Find benchmark passages in training documents by winnowing (Schleimer et al., 2003).

On both sides, each window of consecutive words is fingerprinted by its minimum k-gram hash.
Identical windows share a fingerprint, so joining on it has no false negatives. Each match is then
extended to the full window and compared word by word, so hash collisions cause no false positives.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
than the window size is treated as a single shorter window; an item with no words matches nothing.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from rainledger.llm import batches, bloom
from rainledger.llm.rows import row_key, stored, drop_by_row_key
from rainledger.llm.words import (
    DROP_PUNCTUATION,
    TokenizedTexts,
    ngram_hashes,
    split_words,
)
from rainledger.operators.joins import lookup_join
from rainledger.sources.sizes import repartition_for_parallelism

# Each candidate holds a fingerprint, its window length, the position of its k-gram in the text
# (``place``), and the context words starting at position ``first``.
_CANDIDATES_SCHEMA = "array<struct<fingerprint long, length long, place long, first long, words array<binary>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Report which benchmark windows occur in each row of ``docs``.

    Returns ``doc_id``, ``row_key``, ``n_words``, ``spans`` (the maximal runs of matched words,
    as ``start`` and exclusive ``end``), ``n_hit`` (their total length), the sorted ``item_ids``
    and ``contaminated``. Rows that share an ``item_id`` count as one item. An item with a null
    id still flags a document as contaminated, but is omitted from ``item_ids``.
    """
    windows = stored(_build_benchmark_windows(benchmark, window_size, ngram_size))
    scanned_docs = stored(_find_candidates(docs, windows, ngram_size))
    # Look up only the possible window offsets for each fingerprint. Joining directly to the windows
    # would pair every document containing a common phrase with every item containing it.
    join_keys = ["fingerprint", "length"]
    ngram_offsets = windows.groupBy(*join_keys).agg(collect_set("lead").alias("leads"))
    candidates = scanned_docs.select("serial", inline("marks"))
    fingerprint_matches = lookup_join(
        candidates, ngram_offsets, join_keys, spread_by=["serial"], how="inner"
    )

    start = col("place") - col("lead")
    context_offset = start - col("first")
    candidate_windows = stored(
        fingerprint_matches.withColumn("lead", explode("leads"))
        .where(
            (context_offset >= 0)
            & (context_offset + col("length") <= array_size("words"))
        )
        .select(
            "serial",
            struct(start.alias("start"), (start + col("length")).alias("end")).alias(
                "span"
            ),
            F.slice("words", context_offset + 1, "length").alias("window"),
        )
    )
    matches_by_doc = (
        lookup_join(
            candidate_windows, windows, ["window"], spread_by=["serial"], how="inner"
        )
        .groupBy("serial")
        .agg(
            collect_set("span").alias("occurrences"),
            collect_set("items").alias("items"),
        )
        .select(
            "serial",
            _matched_word_positions(col("occurrences")).alias("hit"),
            array_sort(array_distinct(flatten("items"))).alias("item_ids"),
        )
    )
    return scanned_docs.join(matches_by_doc, "serial", "left").select(
        "row_key.doc_id",
        "row_key",
        "n_words",
        coalesce(_positions_to_spans(col("hit")), array()).alias("spans"),
        zeroifnull(array_size("hit")).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop the rows that contain any benchmark window, preserving all columns."""
    report = find_contamination(docs, benchmark, window_size)
    return drop_by_row_key(
        docs, stored(report.where("contaminated").select("row_key").distinct())
    )


def winnow(
    word_hashes: np.ndarray, word_counts: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint each ``window_size``-word window in concatenated texts of lengths ``word_counts``.

    Returns each window's start, the position of its minimum k-gram hash (the leftmost on a tie),
    and that hash.
    """
    k = min(ngram_size, window_size)
    hashes = ngram_hashes(word_hashes, k)
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, window_size - k + 1):
        shifted = hashes[offset : offset + num_windows]
        np.putmask(min_offsets, shifted < min_hashes, offset)
        np.minimum(min_hashes, shifted, out=min_hashes)
    starts = batches.ranges(
        batches.lengths_to_offsets(word_counts),
        np.maximum(word_counts - window_size + 1, 0),
    )
    return starts, starts + min_offsets[starts], min_hashes[starts]


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return each distinct window with its fingerprint, k-gram offset (``lead``) and item ids."""

    def fingerprint_windows(texts: pa.Array) -> pa.Array:
        words = split_words(texts, DROP_PUNCTUATION)
        hashes, candidates = words.hashes(), []
        item_window_sizes = np.repeat(
            np.minimum(words.counts, window_size), words.counts
        )
        for length in range(1, window_size + 1):
            starts, positions, fingerprints = winnow(
                hashes, words.counts, length, ngram_size
            )
            mask = item_window_sizes[starts] == length
            candidates.append(
                (
                    fingerprints[mask],
                    length,
                    positions[mask],
                    starts[mask],
                    starts[mask] + length,
                )
            )
        return _build_candidate_lists(words, candidates)

    candidate_lists = batches.map_chunks(
        col("text"), lambda: fingerprint_windows, _CANDIDATES_SCHEMA
    )
    return (
        benchmark.select("item_id", candidate_lists.alias("marks"))
        .select("item_id", inline("marks"))
        .withColumns({"lead": col("place") - col("first"), "window": col("words")})
        .groupBy("fingerprint", "length", "lead", "window")
        .agg(array_sort(collect_set("item_id")).alias("items"))
    )


def _find_candidates(docs: DataFrame, windows: DataFrame, ngram_size: int) -> DataFrame:
    """Return each document's fingerprints that pass the benchmark Bloom filter, with context words."""
    lengths = [row.length for row in windows.select("length").distinct().collect()]
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        bloom.build_filter(windows, "fingerprint")
    )

    def scan_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts, DROP_PUNCTUATION)
        hashes, candidates = words.hashes(), []
        for length in lengths:
            starts, positions, fingerprints = winnow(
                hashes, words.counts, length, ngram_size
            )
            # Merge consecutive windows that select the same k-gram into a single candidate.
            first_indices = batches.run_starts(positions)
            last_indices = np.append(first_indices, len(positions))[1:] - 1
            may_match = bloom.may_contain(
                bloom_broadcast.value, fingerprints[first_indices]
            )
            first = first_indices[may_match]
            last = last_indices[may_match]
            ends = starts[last] + length
            candidates.append(
                (fingerprints[first], length, positions[first], starts[first], ends)
            )
        return batches.to_struct_array(
            n_words=words.counts, marks=_build_candidate_lists(words, candidates)
        )

    scan_result = batches.map_chunks(
        col("text"), lambda: scan_texts, f"n_words long, marks {_CANDIDATES_SCHEMA}"
    )
    return (
        repartition_for_parallelism(docs.select("doc_id", "text"))
        .select(row_key(), scan_result.alias("scanned"))
        .select("row_key", "scanned.*", monotonically_increasing_id().alias("serial"))
    )


def _build_candidate_lists(
    words: TokenizedTexts, candidates: Sequence[tuple]
) -> pa.ListArray:
    """Build one ``_CANDIDATES_SCHEMA`` list per text.

    ``candidates`` holds (hashes, length, positions, starts, ends) tuples, with positions, starts
    and ends indexing the concatenated words of all texts.
    """
    arrays = [
        np.broadcast_arrays(hashes.view(np.int64), *rest)
        for hashes, *rest in candidates
    ]
    stacked = np.hstack([np.empty((5, 0), np.int64), *arrays])
    hashes, lengths, positions, starts, ends = stacked[
        :, np.argsort(stacked[2], kind="stable")
    ]
    text_indices = np.searchsorted(np.cumsum(words.counts), positions, side="right")
    text_offsets = batches.lengths_to_offsets(words.counts)[text_indices]
    context_words = words.distinct.take(
        words.indexes[batches.ranges(starts, ends - starts)]
    )
    structs = batches.to_struct_array(
        fingerprint=hashes,
        length=lengths,
        place=positions - text_offsets,
        first=starts - text_offsets,
        words=batches.to_list_array(
            context_words,
            batches.lengths_to_parent_indices(ends - starts),
            len(positions),
        ),
    )
    return batches.to_list_array(structs, text_indices, len(words.counts))


def _matched_word_positions(spans: Column) -> Column:
    positions = transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    return sort_array(array_distinct(flatten(positions)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into contiguous spans with exclusive ends."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )

"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds long token runs
(n-grams) shared by several distinct pages. A block mostly covered by such runs is boilerplate if

- it appears on at least half of the pages, or
- it is outside any article markup and its page frequency is at least twice that of the page's
  main text. This relative threshold preserves articles the host has published more than once.

Repetition cannot detect reader comments, one-off ads or the menus of a single-page host.
A markup filter handles those afterwards: it drops blocks marked as non-content (``FURNITURE``)
and, on pages with article markup, the blocks outside the article.

Large hosts are hash-partitioned into shards, each with its own suffix array. Before blocks are
classified, page counts are summed across shards by 64-bit run hash, so all counts are host-wide.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from rainledger.llm import batches
from rainledger.llm.html_blocks import ARTICLE, FURNITURE, read_blocks
from rainledger.llm.rows import stored, materialize_bucketed
from rainledger.llm.suffix_array import count_pages_sharing_run
from rainledger.llm.words import TokenizedTexts, ngram_hashes
from rainledger.operators.joins import hot_key_finder_from_counts, lookup_join
from rainledger.sources.sizes import repartition_for_parallelism

# Text is part of the host's template if it reaches both this fraction and this number of pages.
TEMPLATE_SHARE, TEMPLATE_MIN_PAGES = 0.5, 5
# The main text's page frequency is estimated as this token-weighted quantile over content blocks.
MAIN_TEXT_QUANTILE = 0.25
# The run hashes are larger than the text itself, so they are shuffled in this many passes.
COUNT_PASSES = 4
# A page is on disk twice while being shuffled to its shard, so write pages in this many passes.
STORE_PASSES = 2

# Sentinel hash: every page contains the empty run, so its count is the total page count.
_EMPTY_RUN = np.uint64(0)
_RUN_COUNTS_SCHEMA = "host string, shard long, runs binary, counts binary"
_SHARD_KEYS = ("host", "shard")
_LENGTH_PREFIX_BYTES = 4


class _PageBatch(NamedTuple):
    """A batch of pages: blocks and zones per page, tokens per block, and page index per token."""

    blocks: list[list[str]]
    zones: list[str]
    tokens: TokenizedTexts
    owners: np.ndarray


def extract_main_text(
    pages: DataFrame, min_run: int = 8, shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` of each row's ``html``, one block per line.

    ``repeated_chars`` and ``marked_chars`` count the characters removed by the repetition and
    markup filters. ``min_run`` is the minimum run length in tokens (words and block terminators).
    Hosts with more than ``shard_bytes`` of HTML are hash-partitioned into shards of about that
    size, which bounds task memory without changing the result.

    Pages with identical text are counted once, and the repetition filter never removes all of a
    page's text. Null HTML yields empty text, and URLs without a host are grouped as one host.
    """
    pages_df = pages.select(
        "page_id", "url", "html", _extract_host(col("url")).alias("host")
    )
    num_shards = ceil(F.sum(zeroifnull(octet_length("html")) + 100) / shard_bytes)
    host_sizes_df = pages_df.groupBy("host").agg(
        num_shards.alias("shards"), count("*").alias("pages")
    )
    large_hosts_df = stored(host_sizes_df.where(col("shards") > 1))

    blocks = batches.map_chunks(
        col("html"), lambda: _parse_layouts, "layout binary, digest binary"
    )
    hot_key_finder = hot_key_finder_from_counts(large_hosts_df, ["host"], "pages")
    shard_id = pmod(
        xxhash64("page_id", "url", "blocks.digest"), coalesce("shards", lit(1))
    )

    def parse_and_shard(df: DataFrame) -> DataFrame:
        parsed_df = repartition_for_parallelism(df).select(
            "page_id", "url", "host", blocks.alias("blocks")
        )
        return lookup_join(
            parsed_df, large_hosts_df, ["host"], ["page_id", "url"], hot=hot_key_finder
        ).select(
            "host", shard_id.alias("shard"), "shards", "page_id", "url", "blocks.*"
        )

    def extract_shard(group: pa.Table, host_counts: pa.Table | None) -> pa.Table:
        layouts = group["layout"].to_pylist()
        unique_layouts = list(dict.fromkeys(layouts))
        extracted = dict(
            zip(
                unique_layouts,
                _remove_boilerplate(
                    _unpack_layouts(unique_layouts), min_run, host_counts
                ),
            )
        )
        columns = [
            group["page_id"],
            group["url"],
            *map(list, zip(*map(extracted.get, layouts))),
        ]
        return pa.table(
            columns, ["page_id", "url", "text", "repeated_chars", "marked_chars"]
        )

    key_schema = pages.select("page_id", "url").schema.toNullable().toDDL()
    schema = f"{key_schema}, text string, repeated_chars long, marked_chars long"
    if large_hosts_df.isEmpty():
        return _group_by_shard(parse_and_shard(pages_df)).applyInArrow(
            lambda group: extract_shard(group, None), schema
        )
    # Bucket by shard so that neither counting nor extraction shuffles the pages again.
    pass_id = pmod(xxhash64("page_id", "url"), lit(STORE_PASSES))
    pass_dfs = [
        parse_and_shard(pages_df.where(pass_id == i)) for i in range(STORE_PASSES)
    ]
    sharded_df = materialize_bucketed(pass_dfs, _SHARD_KEYS)
    host_counts_df = _aggregate_host_run_counts(
        sharded_df.where(col("shards") > 1).drop("page_id", "url"), min_run
    )
    return (
        _group_by_shard(sharded_df)
        .cogroup(_group_by_shard(host_counts_df))
        .applyInArrow(extract_shard, schema)
    )


def _group_by_shard(df: DataFrame):
    return df.groupBy(*_SHARD_KEYS)


def _aggregate_host_run_counts(sharded_df: DataFrame, min_run: int) -> DataFrame:
    """Return host-wide page counts for the runs each shard shares with another shard."""
    # Deduplicate across shards: identical pages are counted only in their lowest-numbered shard.
    first_shards_df = sharded_df.groupBy("host", "digest").agg(
        F.min("shard").alias("shard")
    )
    first_shards_df = materialize_bucketed([first_shards_df], _SHARD_KEYS)

    def aggregate_pass(pass_id: int) -> DataFrame:
        def count_shard_runs(group: pa.Table, canonical_pages: pa.Table) -> pa.Table:
            return _count_runs(
                group, set(canonical_pages["digest"].to_pylist()), min_run, pass_id
            )

        cogrouped = _group_by_shard(sharded_df).cogroup(
            _group_by_shard(first_shards_df)
        )
        shard_counts_df = cogrouped.applyInArrow(
            count_shard_runs, f"{_RUN_COUNTS_SCHEMA}, bucket long"
        )
        host_counts_df = shard_counts_df.groupBy("host", "bucket").applyInArrow(
            _merge_shard_counts, _RUN_COUNTS_SCHEMA
        )
        return stored(host_counts_df, compact=True)

    return reduce(DataFrame.union, map(aggregate_pass, range(COUNT_PASSES)))


def _count_runs(
    shard: pa.Table, counted_digests: set[bytes], min_run: int, pass_id: int
) -> pa.Table:
    """Count the pages in ``counted_digests`` for each run in this pass, one row per bucket."""
    layouts = dict(zip(shard["digest"].to_pylist(), shard["layout"].to_pylist()))
    pages = _unpack_layouts(list(layouts.values()))
    runs = ngram_hashes(pages.tokens.hashes(), min_run)
    page_indices = pages.owners[: len(runs)]
    mask = (page_indices == pages.owners[min_run - 1 :]) & (
        runs % COUNT_PASSES == pass_id
    )
    runs = runs[mask]
    page_indices = page_indices[mask]
    if _EMPTY_RUN % COUNT_PASSES == pass_id:
        runs = np.append(runs, np.full(len(layouts), _EMPTY_RUN))
        page_indices = np.append(page_indices, np.arange(len(layouts)))

    runs, run_indices = np.unique(runs, return_inverse=True)
    run_page_keys = np.sort(run_indices * len(layouts) + page_indices)
    run_indices, page_indices = np.divmod(
        run_page_keys[batches.run_starts(run_page_keys)], len(layouts)
    )
    is_counted = np.array([digest in counted_digests for digest in layouts])
    counts = np.bincount(run_indices[is_counted[page_indices]], minlength=len(runs))

    buckets = (
        runs // COUNT_PASSES % math.ceil(shard["shards"][0].as_py() / COUNT_PASSES)
    )
    shard_key = {"host": shard["host"][0], "shard": shard["shard"][0]}
    return _pack_counts(runs, counts, "bucket", buckets.astype(np.int64), shard_key)


def _merge_shard_counts(bucket: pa.Table) -> pa.Table:
    """Sum the counts of runs found in multiple shards and emit the totals for each such shard."""
    runs, counts = _unpack_counts(bucket)
    runs_per_row = pc.binary_length(bucket["runs"]).to_numpy() // runs.itemsize
    shard_ids = np.repeat(bucket["shard"].to_numpy(), runs_per_row)
    _, run_indices, shards_per_run = np.unique(
        runs, return_inverse=True, return_counts=True
    )
    is_shared = shards_per_run[run_indices] > 1
    totals = np.bincount(run_indices, counts).astype(np.int64)[run_indices[is_shared]]
    return _pack_counts(
        runs[is_shared],
        totals,
        "shard",
        shard_ids[is_shared],
        {"host": bucket["host"][0]},
    )


def _pack_counts(
    runs: np.ndarray,
    counts: np.ndarray,
    key_col: str,
    keys: np.ndarray,
    constant_cols: dict,
):
    """Return one row per distinct key, with ``constant_cols`` and its runs and counts as bytes."""
    order = np.argsort(keys, kind="stable")
    starts = batches.run_starts(keys[order])
    groups = np.split(order, starts)[1:]
    return pa.table(
        {
            **{
                column: pa.repeat(value, len(groups))
                for column, value in constant_cols.items()
            },
            key_col: keys[order[starts]],
            "runs": pa.array(
                [runs[indices].tobytes() for indices in groups], pa.binary()
            ),
            "counts": pa.array(
                [counts[indices].tobytes() for indices in groups], pa.binary()
            ),
        }
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs, counts = (b"".join(table[name].to_pylist()) for name in ("runs", "counts"))
    return np.frombuffer(runs, np.uint64), np.frombuffer(counts, np.int64)


def _extract_host(url: Column) -> Column:
    """Return the lowercase hostname without user info, port or a leading "www."."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return coalesce(regexp_extract(lower(url), pattern, 1), lit(""))


def _parse_layouts(pages: pa.Array) -> pa.Array:
    """Return each page's compressed layout (a line of zones, then a line per block) and digest."""
    layouts = [
        "\n".join(
            ["".join(zone for _, zone in blocks), *(text for text, _ in blocks)]
        ).encode()
        for blocks in map(read_blocks, pages.to_pylist())
    ]
    return batches.to_struct_array(
        layout=list(map(_compress, layouts)), digest=list(map(xxh3_128_digest, layouts))
    )


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(_LENGTH_PREFIX_BYTES, "big") + pa.compress(
        data, "zstd", asbytes=True
    )


def _decompress(data: bytes) -> bytes:
    size = int.from_bytes(data[:_LENGTH_PREFIX_BYTES], "big")
    return pa.decompress(data[_LENGTH_PREFIX_BYTES:], size, "zstd", asbytes=True)


def _unpack_layouts(layouts: Sequence[bytes]) -> _PageBatch:
    pages = [_decompress(layout).decode().split("\n") for layout in layouts]
    zones = [lines[0] for lines in pages]
    blocks = [lines[1:] for lines in pages]
    # The trailing space produces an empty token that acts as the block terminator.
    padded_blocks = pa.array(
        [f"{text} " for texts in blocks for text in texts], pa.large_binary()
    )
    words = pc.split_pattern(padded_blocks, " ")
    block_lengths = words.value_lengths().to_numpy().astype(np.int64)
    encoded = words.flatten().dictionary_encode()
    tokens = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), block_lengths
    )
    page_indices = np.repeat(
        batches.lengths_to_parent_indices(np.array([len(texts) for texts in blocks])),
        block_lengths,
    )
    return _PageBatch(blocks, zones, tokens, page_indices)


def _remove_boilerplate(
    pages: _PageBatch, min_run: int, host_counts: pa.Table | None
) -> list[tuple[str, int, int]]:
    """Return ``(text, repeated_chars, marked_chars)`` for each of a host's deduplicated pages."""
    num_host_pages = len(pages.blocks)
    host_run_counts = 1
    if host_counts:
        runs, counts = _unpack_counts(host_counts)
        lookup_keys = np.append(
            _EMPTY_RUN, ngram_hashes(pages.tokens.hashes(), min_run)
        )
        page_counts = (
            pc.take(counts, pc.index_in(lookup_keys, pa.array(runs)))
            .fill_null(1)
            .to_numpy()
        )
        num_host_pages = page_counts[0]
        host_run_counts = page_counts[1:]
    block_lengths = pages.tokens.counts
    frequencies = _block_page_frequencies(pages, min_run, host_run_counts)
    template_threshold = max(
        TEMPLATE_MIN_PAGES, math.ceil(TEMPLATE_SHARE * num_host_pages)
    )

    results = []
    blocks_per_page = np.array([len(texts) for texts in pages.blocks])
    for texts, zone_codes, offset in zip(
        pages.blocks, pages.zones, batches.lengths_to_offsets(blocks_per_page)
    ):
        page_slice = slice(offset, offset + len(texts))
        zones = np.array(list(zone_codes), "U1")
        is_content = zones == ARTICLE if ARTICLE in zone_codes else zones != FURNITURE
        baseline = _weighted_quantile(
            frequencies[page_slice][is_content],
            block_lengths[page_slice][is_content],
            MAIN_TEXT_QUANTILE,
        )
        thresholds = np.where(
            zones == ARTICLE, template_threshold, min(template_threshold, 2 * baseline)
        )
        is_repeated = frequencies[page_slice] >= thresholds
        if is_repeated[is_content].all():
            is_repeated &= ~is_content
        char_counts = np.array([len(text) for text in texts], int)
        main_text = "\n".join(
            texts[i] for i in np.flatnonzero(is_content & ~is_repeated)
        )
        results.append(
            (
                main_text,
                int(char_counts[is_repeated].sum()),
                int(char_counts[~is_content & ~is_repeated].sum()),
            )
        )
    return results


def _block_page_frequencies(
    pages: _PageBatch, min_run: int, host_run_counts: np.ndarray | int
) -> np.ndarray:
    """Return the median page frequency of each block's tokens."""
    block_lengths = pages.tokens.counts
    page_counts = count_pages_sharing_run(
        pages.tokens.indexes, pages.owners, min_run, host_run_counts
    )
    radix = page_counts.max(initial=0) + 1
    sorted_counts = (
        np.sort(batches.lengths_to_parent_indices(block_lengths) * radix + page_counts)
        % radix
    )
    return sorted_counts[
        batches.lengths_to_offsets(block_lengths) + (block_lengths - 1) // 2
    ]


def _weighted_quantile(values: np.ndarray, weights: np.ndarray, quantile: float) -> int:
    if not len(values):
        return 1
    order = np.argsort(values)
    return values[order][
        np.searchsorted(np.cumsum(weights[order]), quantile * weights.sum())
    ]

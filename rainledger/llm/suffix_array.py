"""Find token sequences that are duplicated across pages using a suffix array."""

import numpy as np

from rainledger.llm import batches


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the suffix array and the rank of the suffix at each position. Two suffixes share a rank
    if and only if their first ``depth`` tokens match. Tokens must be non-negative integers.
    """
    ranks, prefix_length = tokens.astype(np.int64), 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 2)
        keys[: max(len(keys) - step, 0)] += ranks[step:] + 1
        suffixes = np.argsort(keys)
        ranks[suffixes] = np.cumsum(np.diff(keys[suffixes], prepend=-1) > 0) - 1
        prefix_length += step
        if prefix_length >= depth:
            return suffixes, ranks


def count_pages_sharing_run(
    tokens: np.ndarray,
    pages: np.ndarray,
    min_run: int,
    min_counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Return, per token, the maximum page frequency of the ``min_run``-token n-grams covering it.

    ``pages`` holds each token's page number. Longer duplicates consist of n-grams of that length,
    each of which is one interval of the suffix array. Tokens outside any duplicate get 1.
    ``min_counts`` is a lower bound per n-gram start position that includes pages outside this
    token stream.
    """
    suffixes, ranks = sort_suffixes(tokens, min_run)
    within_page = np.zeros(len(tokens), bool)
    num_ngrams = max(len(tokens) - min_run + 1, 0)
    within_page[:num_ngrams] = pages[:num_ngrams] == pages[min_run - 1 :]
    suffixes = suffixes[within_page[suffixes]]

    page_count = pages.max(initial=0) + 1
    rank_page_keys = np.sort(ranks[suffixes] * page_count + pages[suffixes])
    distinct_keys = rank_page_keys[batches.run_starts(rank_page_keys)]
    pages_per_rank = np.bincount(distinct_keys // page_count, minlength=len(ranks))
    pages_per_ngram = pages_per_rank[ranks]
    pages_per_ngram[:num_ngrams] = np.maximum(pages_per_ngram[:num_ngrams], min_counts)
    start_counts = np.where(within_page, pages_per_ngram, 1)
    max_counts = start_counts.copy()
    for offset in range(1, min_run):
        np.maximum(max_counts[offset:], start_counts[:-offset], out=max_counts[offset:])
    return max_counts

"""Subword lattices that sum over all segmentations of a word using the forward algorithm."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from rainledger.llm import batches

# End-of-word sentinel that never appears in a vocabulary piece.
_WORD_END = 256
_ALPHABET_SIZE = 257


class Trie(NamedTuple):
    """Arc ``i`` is ``node * _ALPHABET_SIZE + byte``, leads to node ``i + 1``, and may end a piece."""

    arcs: np.ndarray
    piece_at: np.ndarray


def build_trie(pieces: Sequence[bytes]) -> Trie:
    transitions: dict[int, int] = {}
    terminal_arcs = []
    for piece in pieces:
        node = 0
        for byte in piece:
            node = transitions.setdefault(
                node * _ALPHABET_SIZE + byte, len(transitions) + 1
            )
        terminal_arcs.append(node - 1)
    piece_at = np.full(len(transitions), -1)
    piece_at[terminal_arcs] = np.arange(len(pieces))
    return Trie(np.array(list(transitions)), piece_at)


class Lattice:
    """All vocabulary piece matches in a batch of words, each prefixed with a space.

    Methods take ``log_probabilities`` of shape (pieces, models).
    """

    def __init__(self, words: Sequence[bytes], trie: Trie):
        self._sizes = np.fromiter(map(len, words), int) + 2
        self._firsts = batches.lengths_to_offsets(self._sizes)
        self._lasts = self._firsts + self._sizes - 1
        symbols = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8).astype(
            np.int16
        )
        symbols[self._lasts] = _WORD_END

        arc_index, matches = pd.Index(trie.arcs), []
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), int)
        while len(starts):
            nodes = (
                arc_index.get_indexer(
                    nodes * _ALPHABET_SIZE + symbols[starts + len(matches)]
                )
                + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            piece_ids = trie.piece_at[nodes - 1]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[terminal],
                    starts[terminal] + len(matches) + 1,
                    piece_ids[terminal],
                )
            )
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*matches))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log likelihood per word and model, marginalised over all segmentations."""
        return self._sweep(self._firsts, self._starts, self._ends, log_probabilities)[
            self._lasts
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return one model's expected piece counts via forward-backward, weighted by word count."""
        forward = self._sweep(
            self._firsts, self._starts, self._ends, log_probabilities
        )[:, 0]
        backward = self._sweep(
            self._lasts, self._ends, self._starts, log_probabilities
        )[:, 0]
        word_indices = batches.lengths_to_parent_indices(self._sizes)[self._starts]
        edge_log_probs = (
            forward[self._starts]
            + log_probabilities[self._pieces, 0]
            + backward[self._ends]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._lasts][word_indices])
            * word_counts[word_indices]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _sweep(self, origins, sources, targets, log_probabilities) -> np.ndarray:
        """Return the log-sum-exp of paths from origin to each position, vectorised over words."""
        num_positions = self._sizes.sum()
        depths = np.abs(targets - np.repeat(origins, self._sizes)[targets])
        order = np.argsort(depths * num_positions + targets)
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        target_starts = batches.run_starts(targets)
        level_starts = batches.run_starts(depths[order[target_starts]])
        bounds = np.append(target_starts, len(targets))

        log_sums = np.zeros((num_positions, log_probabilities.shape[1]))
        for start, end in pairwise([*level_starts, len(target_starts)]):
            edges = slice(bounds[start], bounds[end])
            group_starts = target_starts[start:end]
            path_log_probs = log_sums.take(sources[edges], 0) + log_probabilities.take(
                piece_ids[edges], 0
            )
            log_sums[targets[group_starts]] = np.logaddexp.reduceat(
                path_log_probs, group_starts - group_starts[0]
            )
        return log_sums

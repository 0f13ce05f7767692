"""Tokenize text with a fixed public byte-level BPE vocabulary read from a tiktoken rank file."""

import base64
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from rainledger.llm import batches
from rainledger.llm.words import HashedWords, split_words

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
# The rank files' pre-tokenization pattern, modified to match whitespace one character at a time
# so that a word is split the same way regardless of context.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
ID_TYPE = np.dtype(np.uint16)

# BPE merging is quadratic in word length, so long words are split into chunks. The chunk
# separator never occurs in a word, and its id is removed after encoding.
_STRETCH_CHARS, _STRETCH_END = 256, b"\n"
_WORD_CACHE_SIZE = 2**17


def load_pieces(path: str | None = None) -> list[bytes]:
    """Load the subword pieces in id order, by default from a file in ``TOKENIZER_DIR``.

    The file only needs to exist on the calling machine.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Pass the path of a vocabulary file, or set TOKENIZER_DIR."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(piece): int(rank)
            for piece, rank in map(bytes.split, lines)
        }
    if (
        sum(len(piece) == 1 for piece in ranks) < 256
        or len(ranks) > np.iinfo(ID_TYPE).max
    ):
        raise ValueError(
            f"{path} must hold all 256 single bytes and fewer than 65,536 pieces."
        )
    return sorted(ranks, key=ranks.get)


class SubwordEncoder:
    """Encodes texts as subword ids, packed as ``ID_TYPE``.

    Each word is ASCII-lowercased and prefixed with one space. No piece spans two words, so a
    batch's uncached words are encoded in one call and cached until the cache is full. The ids
    decode losslessly to the normalized words, and equal words get equal ids.
    """

    def __init__(self, pieces: Sequence[bytes]):
        ranks = {
            piece: rank
            for rank, piece in enumerate(pieces)
            if len(piece) == 1 or b" " not in piece[1:] and _STRETCH_END not in piece
        }
        self._stretch_end = ranks[_STRETCH_END]
        self._merger = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._piece_bytes = np.fromiter(map(len, pieces), int)
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        # Dictionary indices are assigned in order of appearance, so cached words keep theirs.
        indexed = pa.concat_arrays(
            [self._known_words, words.distinct]
        ).dictionary_encode()
        num_cached = len(self._known_words)
        ids = pa.concat_arrays(
            [self._known_ids, self._encode(indexed.dictionary[num_cached:])]
        )
        self._known_words, self._known_ids = (
            indexed.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        ids_per_word = ids.take(indexed.indices[num_cached:].take(words.indexes))
        ids_per_text = batches.to_list_array(
            ids_per_word, batches.lengths_to_parent_indices(words.counts), len(texts)
        )
        return pc.binary_join(ids_per_text, b"")

    def _encode(self, words: pa.Array) -> pa.Array:
        strings = words.view(pa.string())
        lengths = pc.binary_length(words).to_numpy()
        if lengths.max(initial=0) > _STRETCH_CHARS:
            chunk_pattern = f"(.{{{_STRETCH_CHARS}}})"
            strings = pc.replace_substring_regex(
                strings, chunk_pattern, rb"\1" + _STRETCH_END
            )
        joined = " ".join(["", *strings.to_numpy(zero_copy_only=False)])
        ids = self._merger.encode_to_numpy(joined, disallowed_special=()).astype(
            ID_TYPE
        )
        ids = ids[ids != self._stretch_end]
        word_ends = np.cumsum(lengths + 1)
        id_ends = np.searchsorted(
            np.cumsum(self._piece_bytes[ids]), word_ends, side="right"
        )
        offsets = np.append(0, id_ends * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(id_ends), buffers)


class SubwordWordHasher:
    """Hashes words directly from :class:`SubwordEncoder` ids, without decoding them to text."""

    def __init__(self, pieces: Sequence[bytes]):
        self._starts_word = np.array([piece.startswith(b" ") for piece in pieces])

    def __call__(self, packed_ids: pa.Array) -> HashedWords:
        ids = np.frombuffer(b"".join(packed_ids.to_pylist()), ID_TYPE)
        text_ends = np.cumsum(
            pc.binary_length(packed_ids).to_numpy() // ID_TYPE.itemsize
        )
        word_starts = np.flatnonzero(self._starts_word.take(ids))
        # A word's hash is the sum of the hashes of its (position in word, id) pairs.
        positional_ids = np.arange(1, len(ids) + 1)
        positional_ids -= word_starts.repeat(np.diff(word_starts, append=len(ids)))
        positional_ids <<= 8 * ID_TYPE.itemsize
        positional_ids |= ids
        prefix_sums = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(_splitmix64_mix(positional_ids.view(np.uint64)), out=prefix_sums[1:])
        hashes = np.diff(prefix_sums[word_starts], append=prefix_sums[-1:])
        return HashedWords(
            hashes, np.diff(np.searchsorted(word_starts, text_ends), prepend=0)
        )


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function (Steele, Lea and Flood, 2014) in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values

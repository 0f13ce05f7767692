"""Tokenize batches of texts, and hash words and n-grams consistently in Spark and NumPy."""

from collections.abc import Sequence
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned
from xxhash import xxh64_intdigest

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# The seed of Spark's xxhash64.
HASH_SEED = 42
# Sentinel tokens for the start and end of a text. Real words are never empty or contain a space.
START_MARK, END_MARK = b" ", b""

# Byte translation tables applied before splitting on whitespace. Both lower-case A-Z, and the
# second also replaces non-alphanumeric ASCII characters with spaces.
KEEP_PUNCTUATION = bytes(range(256)).lower()
DROP_PUNCTUATION = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in KEEP_PUNCTUATION
)

_ROTATION = 7


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: distinct words, an index per occurrence, and per-text counts."""

    distinct: pa.Array
    indexes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_all(self.distinct.to_numpy(zero_copy_only=False))[self.indexes]


class HashedWords(NamedTuple):
    """Flattened word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def hashed_words(texts: pa.Array) -> HashedWords:
    words = split_words(texts)
    return HashedWords(words.hashes(), words.counts)


def split_words(
    texts: pa.Array, translation: bytes = KEEP_PUNCTUATION
) -> TokenizedTexts:
    """Split texts into lower-cased words, as UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    # Convert blank strings to null, since Arrow would split them into one empty word.
    cleaned = [(text or b"").translate(translation).strip() or None for text in encoded]
    word_lists = pc.ascii_split_whitespace(
        pa.array(cleaned, pa.binary()).view(pa.string())
    )
    words = word_lists.flatten().view(pa.binary()).dictionary_encode()
    counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def hash_all(values) -> np.ndarray:
    """Hash each byte string to an unsigned integer with the same bits as Spark's ``xxhash64``."""
    return np.fromiter(map(xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sequence of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for step in range(1, n):
        hashes = (hashes << _ROTATION | hashes >> 64 - _ROTATION) ^ word_hashes[
            step : step + count
        ]
    return hashes


def ngram_hash(hash_cols: Sequence[str]) -> Column:
    """Hash one n-gram from its word hash columns, matching :func:`ngram_hashes`."""

    def combine_hashes(acc: Column, word_hash: Column) -> Column:
        high = shiftleft(acc, _ROTATION)
        low = shiftrightunsigned(acc, 64 - _ROTATION)
        return high.bitwiseOR(low).bitwiseXOR(word_hash)

    return reduce(combine_hashes, map(col, hash_cols))

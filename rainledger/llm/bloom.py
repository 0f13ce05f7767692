"""A fixed-size Bloom filter for dropping non-matching hashes before a shuffle join.

As the filter saturates, more false positives reach the join. There are no false negatives.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

# 8 MiB of 64-bit blocks. A hash's low bits select a block, and its 6-bit fields at the offsets
# below select three bits within that block.
NUM_BLOCKS = 2**20
_BIT_FIELDS = (20, 26, 32)


def build_filter(df: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from a 64-bit hash column, collecting at most ``NUM_BLOCKS`` rows."""
    masks = (
        expr(f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))")
        for shift in _BIT_FIELDS
    )
    nonzero_blocks = (
        df.groupBy(col(column).bitwiseAND(NUM_BLOCKS - 1).cast("int").alias("cell"))
        .agg(bit_or(reduce(Column.bitwiseOR, masks)).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(NUM_BLOCKS, np.int64)
    blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)


def may_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = reduce(
        np.bitwise_or, (np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_FIELDS)
    )
    return blocks[(hashes & NUM_BLOCKS - 1).view(np.int64)] & masks == masks

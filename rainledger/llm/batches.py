"""Apply Python functions to text in Arrow batches whose size is independent of text length."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working memory is tens of times the chunk size.
CHUNK_BYTES = 2 * 2**20
ROWS_PER_BATCH = 256


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Slice a string or binary array into chunks of about ``CHUNK_BYTES``, keeping values whole."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    chunk_starts = run_starts(np.cumsum(sizes) // CHUNK_BYTES)
    for start, end in pairwise([*chunk_starts, len(values)]):
        yield values[start:end]


def iter_first_column_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Iterate over the first column of a task's record batches in chunks."""
    return (chunk for batch in batches for chunk in iter_chunks(batch.column(0)))


def map_chunks(
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a function to a column in chunks with an Arrow UDF, producing one result per value.

    ``func_factory`` runs once per task and returns the function to apply.
    """

    def process_arrays(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for array in arrays:
            yield from map(func, iter_chunks(array))
        # Workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return arrow_udf(process_arrays, return_type)(column)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows, as dicts, through a generator."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            row
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch.slice(offset, ROWS_PER_BATCH).to_pylist()
        )
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, parent_indices: np.ndarray, num_lists: int) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths), lengths
    )

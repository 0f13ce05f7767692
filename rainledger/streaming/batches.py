"""Read landing folders as streams and apply each micro-batch to a table exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.schemas import TABLES, to_ddl
from rainledger.sources.scratch import in_buckets, materialize
from rainledger.sources.sizes import fits_broadcast

# Keyword arguments of ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

FILES_PER_BATCH = 1000
# Maximum number of 64-bit words in the broadcast bitmap of a batch's keys, regardless of key count.
KEY_FILTER_CELLS = 2**22


def read_landing(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in ``path`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(path))


class StaticTable:
    """A lookup table for stream-static joins, prepared once when the stream starts.

    Unless it is small enough to broadcast, it is bucketed by join key so that only the batch's
    keys are shuffled. A ``derived`` table is materialized regardless of size.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], derived: bool = False):
        self.keys = list(keys)
        self.is_small = fits_broadcast(rows)
        if self.is_small:
            self.rows = materialize(rows) if derived else rows
        else:
            self.rows = in_buckets(rows, self.keys)


class MicroBatch:
    """Prefilters large tables by the keys of a micro-batch of any size, without shuffling them."""

    def __init__(self, batch_id: int):
        self.id = batch_id
        self._cached: list[DataFrame] = []

    def relevant(self, table: StaticTable, rows: DataFrame) -> DataFrame:
        """Return a superset of the rows of ``table`` whose keys occur in ``rows``."""
        if table.is_small:
            return table.rows
        batch_keys = self._keep(rows).select(*table.keys).distinct()
        return table.rows.join(batch_keys.hint("shuffle_hash"), table.keys, "left_semi")

    def stored(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Return a superset of the rows written to ``table`` whose keys occur in ``rows``."""
        key_hash = xxhash64(*table.keys)
        word_index = pmod(shiftright(key_hash, 6), lit(KEY_FILTER_CELLS))
        bit_index = key_hash.bitwiseAND(63).cast("int")
        bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)

        def apply_key_filter(stored_df: DataFrame) -> DataFrame:
            if fits_broadcast(stored_df):
                return stored_df
            bitmap = (
                self._keep(rows)
                .groupBy(word_index.alias("_cell"))
                .agg(bit_or(bit_mask).alias("_bits"))
            )
            is_bit_set = (word_index == col("_cell")) & (
                col("_bits").bitwiseAND(bit_mask) != 0
            )
            return stored_df.join(broadcast(bitmap), is_bit_set, "left_semi")

        return table.written(apply_key_filter)

    def _keep(self, rows: DataFrame) -> DataFrame:
        if not rows.is_cached:
            self._cached.append(rows.persist())
        return rows

    def release(self) -> None:
        for rows in reversed(self._cached):
            rows.unpersist()


def start_incremental_query(
    stream: DataFrame,
    target: KeyedTable,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each batch not yet committed to ``target``.

    ``process_batch`` must make a single write, tagged with the batch id. The checkpoint is stored
    inside the table's folder, so offsets stay with the data and a restart resumes from them.
    """

    def process_if_uncommitted(rows: DataFrame, batch_id: int) -> None:
        if target.ends_with_batch(batch_id):
            return
        batch = MicroBatch(batch_id)
        try:
            process_batch(rows, batch)
        finally:
            batch.release()

    writer = stream.writeStream.foreachBatch(process_if_uncommitted).trigger(**trigger)
    return writer.option("checkpointLocation", f"{target.path}/_stream").start()

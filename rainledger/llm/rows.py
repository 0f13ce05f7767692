"""Materialize narrow per-document results and join them back to their documents by row key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64
from pyspark.sql.types import AtomicType

from rainledger.session import session_settings
from rainledger.sources.folders import Folder
from rainledger.sources.scratch import in_buckets, materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold a batch off-heap while it is processed in chunks.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def stored(
    df: DataFrame, scratch: Folder | None = None, compact: bool = False
) -> DataFrame:
    """Materialize ``df`` to the shared folder, or ``scratch``, and clean up its shuffle files."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, scratch and (scratch / uuid.uuid4().hex).path, compact)


def materialize_bucketed(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Materialize ``parts`` as one bucketed table, so grouping by ``keys`` needs no shuffle.

    Shuffle files are cleaned up as in :func:`stored`, so only one part at a time is on disk twice,
    as shuffle files and as materialized rows.
    """
    first, *others = parts
    with session_settings(first.sparkSession, _MATERIALIZE_CONF):
        return in_buckets(first, keys, *others)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids.

    The key is never null, and sorts by id with null ids last.
    """
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("row_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_by_row_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Remove the documents whose ``row_key`` appears in ``keys_to_drop``."""
    return join_by_row_key(docs, keys_to_drop.select("row_key"), "left_anti")


def deduplicate_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one document per key, given every row's ``row_key``. Only duplicates are shuffled.

    Among duplicates, the first row in the order of the other atomic-typed columns is kept.
    """
    duplicate_keys = stored(
        keys.groupBy("row_key").count().where("count > 1").select("row_key")
    )
    if duplicate_keys.isEmpty():
        return docs
    rank = unique_column_name(docs, "rank")
    atomic_columns = [
        field.name for field in docs.schema if isinstance(field.dataType, AtomicType)
    ]
    key_window = Window.partitionBy(row_key()).orderBy(
        *(f"`{name}`" for name in atomic_columns if name != "text")
    )
    ranked = join_by_row_key(docs, duplicate_keys).withColumn(
        rank, row_number().over(key_window)
    )
    return drop_by_row_key(docs, duplicate_keys).union(
        ranked.where(col(rank) == 1).drop(rank)
    )


def join_by_row_key(docs: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``docs`` to ``right`` on ``row_key``. On name conflicts, keep ``right``'s columns."""
    join_key = unique_column_name(docs, "row_key")
    left = docs.drop(*right.drop("row_key").columns)
    return left.join(
        right.withColumnRenamed("row_key", join_key), row_key() == col(join_key), how
    ).drop(join_key)

"""Incrementally remove exact duplicates from a folder of documents with Structured Streaming.

One stream records the digest and locator (file and row) of each incoming document. A second
stores the smallest id, its locator and the row count per digest in RocksDB, with no expiry.
The state holds no text: when a digest occurs more than once, the texts are fetched by locator
and compared in full. All processing runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from rainledger.llm.rows import stored, text_or_empty, unique_column_name
from rainledger.operators.joins import hot_key_finder_from_counts, lookup_join
from rainledger.session import session_settings
from rainledger.sources.folders import Folder
from rainledger.sources.scratch import create_app_scratch_folder
from rainledger.sources.tables import parquet_location

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # All state stores on an executor share one memory budget and do not preallocate disk space.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # Each incremental run is a single micro-batch, so stores need not stay loaded after commit.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces for speed."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


class ExactDeduplicator:
    """Deduplicate texts in the Parquet file or folder ``source``, storing state in ``state_dir``.

    Texts are compared after :func:`normalize_whitespace`, with null treated as empty. Exactly one
    row per group is kept: the one with the smallest ``doc_id`` (nulls last), with ties broken by
    file and row order. ``source`` is append-only: files may be added but not changed or removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = str(source).rstrip("/")
        self._arriving = _read_digest_stream(spark, self._source, digest)
        self._state = (
            Folder(spark, str(state_dir))
            if state_dir
            else create_app_scratch_folder(spark, "dedup")
        )
        self._arrivals = (self._state / "arrivals").path

    def catch_up(self) -> "ExactDeduplicator":
        """Ingest all unprocessed files. An interrupted call is safe to retry."""
        digest_writer = self._arriving.writeStream.format("parquet").option(
            "path", self._arrivals
        )
        self._run(digest_writer, "reading")
        digest_stream = self._spark.readStream.schema(self._arriving.schema).parquet(
            self._arrivals
        )
        # Use a noop sink because :meth:`decisions` reads the result from the state store.
        state_writer = _group_duplicates(
            digest_stream, "digest"
        ).writeStream.outputMode("update")
        self._run(state_writer.format("noop"), "groups")
        return self

    def decisions(self) -> DataFrame:
        """Return one row per ingested document, including dropped duplicates.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        Distinct texts whose digests collide form separate groups.
        """
        ingested = self._spark.read.schema(self._arriving.schema).parquet(
            self._arrivals
        )
        groups = self._stored_groups(ingested)
        hot_key_finder = hot_key_finder_from_counts(groups, ["digest"], "group_size")

        def join_on_digest(
            df: DataFrame, lookup: DataFrame, how: str = "inner"
        ) -> DataFrame:
            return lookup_join(
                df,
                lookup,
                ["digest"],
                spread_by=["document"],
                how=how,
                hot=hot_key_finder,
            )

        members = stored(
            join_on_digest(ingested, groups).select("*", "document.locator")
        )
        candidates = members.where(col("group_size") > 1)
        texts = self._fetch(candidates, "locator", ["text"])
        normalized = texts.select(
            "locator", normalize_whitespace(text_or_empty()).alias("content")
        )
        candidates = stored(normalized.join(candidates, "locator"))

        is_kept = col("document") == col("keeper")
        canonical = candidates.where(is_kept).select(
            "digest", col("content").alias("original")
        )
        mismatches = join_on_digest(candidates, canonical).where(
            col("content") != col("original")
        )
        collisions = stored(mismatches.select("digest").distinct())
        if not collisions.isEmpty():
            colliding_docs = join_on_digest(candidates, collisions, "left_semi").drop(
                "keeper", "group_size"
            )
            regrouped = lookup_join(
                colliding_docs,
                _group_duplicates(colliding_docs, "content"),
                ["content"],
                ["document"],
            )
            members = members.join(collisions, "digest", "anti").unionByName(
                regrouped.drop("content")
            )
        return members.select(
            "document.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        locator_col = unique_column_name(
            self._spark.read.parquet(self._source), "locator"
        )
        return self._fetch(self.decisions().where("kept"), locator_col, ["*"]).drop(
            locator_col
        )

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        checkpointed = writer.option(
            "checkpointLocation", (self._state / checkpoint_name).path
        )
        with session_settings(self._spark, STATE_STORE_CONF):
            checkpointed.trigger(availableNow=True).start().awaitTermination()

    def _stored_groups(self, ingested: DataFrame) -> DataFrame:
        checkpoint = self._state / "groups"
        if not (checkpoint / "state").exists():
            return stored(_group_duplicates(ingested.limit(0), "digest"))
        with session_settings(self._spark, STATE_STORE_CONF):
            state = self._spark.read.format("statestore").load(checkpoint.path)
            return stored(
                state.select("key.*", "value.*").toDF("digest", "keeper", "group_size")
            )

    def _fetch(
        self, locators: DataFrame, locator_col: str, columns: list[str]
    ) -> DataFrame:
        """Read the source rows identified by ``locators``.

        Locators are packed into bitmasks of 64 rows each. On all but the largest tables, this
        makes them small enough for Spark to broadcast, which avoids shuffling the text.
        """
        block_keys = [col("locator.file"), shiftright("locator.row", 6).alias("block")]
        row_bit = expr("shiftleft(1L, int(locator.row % 64))")
        masks = stored(locators.groupBy(*block_keys).agg(bit_or(row_bit).alias("mask")))
        source_df = self._spark.read.parquet(self._source)
        return (
            source_df.select(
                struct(*columns).alias("columns"),
                _row_locator(source_df).alias("locator"),
            )
            .select("*", *block_keys)
            .join(masks, ["block", "file"])
            .where(col("mask").bitwiseAND(row_bit) != 0)
            .select("columns.*", col("locator").alias(locator_col))
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, first staging the input as Parquet if needed."""
    source = parquet_location(docs)
    if source is None:
        source = (
            create_app_scratch_folder(docs.sparkSession, "landing") / "documents"
        ).path
        docs.write.parquet(source)
    return ExactDeduplicator(docs.sparkSession, source).catch_up().kept_documents()


def _read_digest_stream(
    spark: SparkSession, source: str, digest: Callable[[Column], Column]
):
    """Stream each new row's ``digest`` and a ``document`` struct that sorts by id, then locator."""
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # Use a glob pattern so that the source can be either a single file or a folder.
    parent, _, name = source.rpartition("/")
    source_df = reader.parquet(f"{parent or '.'}/{{{name}}}")
    id_is_null = col("doc_id").isNull().alias("lacks_id")
    return source_df.select(
        digest(normalize_whitespace(text_or_empty())).alias("digest"),
        struct(id_is_null, "doc_id", _row_locator(source_df).alias("locator")).alias(
            "document"
        ),
    )


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _group_duplicates(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.min("document").alias("keeper"), count("*").alias("group_size")
    )

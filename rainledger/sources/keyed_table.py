"""A table with atomic inserts and upserts, backed by plain Spark files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import count, desc, rank

from rainledger.sources.folders import Folder
from rainledger.sources.schemas import Schema, to_ddl, empty_table
from rainledger.sources.versions import VERSION_COLUMN, Version, Versions

INSERT, UPSERT = "insert", "upsert"

RowFilter = Callable[[DataFrame], DataFrame]


def _keep_all_rows(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable:
    """A merge-on-read table where the latest write for a key replaces all its earlier rows.

    Each write creates a version containing only the changed keys, so its cost scales with the
    change rather than the table. Every ``compact_after`` writes are compacted into one version,
    along with earlier compacted versions that are at most twice their combined size. This keeps
    both the rewrites per row and the compacted versions opened per read logarithmic.

    ``inherited`` rows are included in reads without being copied, and writes never replace them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        file_format: str = "parquet",
        inherited: DataFrame | None = None,
        compact_after: int = 20,
    ):
        self.path = str(path)
        self.schema = schema
        self.keys = list(keys)
        self._spark = spark
        self._versions = Versions(spark, self.path)
        self._file_format = file_format
        self.inherited = inherited
        self._compact_after = compact_after

    def read(self, key_filter: RowFilter = _keep_all_rows) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``key_filter`` is applied at scan time, before the shuffle that merges versions.
        """
        stored_rows = self.written(key_filter)
        if self.inherited is None:
            return stored_rows
        return stored_rows.unionByName(
            key_filter(self.inherited), allowMissingColumns=True
        )

    def written(self, key_filter: RowFilter = _keep_all_rows) -> DataFrame:
        """Return a snapshot like :meth:`read`, excluding inherited rows."""
        return self._rows_of(self._live_versions(), key_filter)

    def insert(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append ``rows`` and return the row count. Their keys must not already be in the table."""
        return self._change(rows, INSERT, batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Upsert ``rows``, replacing earlier writes for their keys, and return the row count."""
        return self._change(rows, UPSERT, batch_id)

    def ends_with_batch(self, batch_id: int) -> bool:
        """Check if ``batch_id`` is the last committed micro-batch, e.g. a replay after failure."""
        for version in self._versions.newest_first():
            if version.batch_id is not None:
                return version.batch_id == batch_id
        return False

    def _change(self, rows: DataFrame, mode: str, batch_id: int | None) -> int:
        row_count = self._write(rows, mode, batch_id)
        live_versions = self._live_versions()
        num_compacted = sum(version.first < version.number for version in live_versions)
        if len(live_versions) - num_compacted >= self._compact_after:
            sizes = [
                Folder(self._spark, version.path).size() for version in live_versions
            ]
            while num_compacted and sizes[num_compacted - 1] <= 2 * sum(
                sizes[num_compacted:]
            ):
                num_compacted -= 1
            to_compact = live_versions[num_compacted:]
            mode = (
                UPSERT
                if any(version.kind == UPSERT for version in to_compact)
                else INSERT
            )
            self._write(
                self._rows_of(to_compact, _keep_all_rows),
                mode,
                None,
                to_compact[0].first,
            )
        return row_count

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        batch_id: int | None,
        first_version: int | None = None,
    ):
        columns = [f"cast(`{name}` as {dtype})" for name, dtype in self.schema.items()]
        observation = Observation()
        observed = rows.selectExpr(*columns).observe(
            observation, count("*").alias("rows")
        )
        staging_folder = self._versions.draft()
        observed.write.format(self._file_format).mode("append").save(
            staging_folder.path
        )
        row_count = observation.get["rows"]
        if row_count:
            self._versions.publish(staging_folder, mode, batch_id, first_version)
        else:
            staging_folder.discard()
        return row_count

    def _live_versions(self) -> list[Version]:
        """Return versions not superseded by compaction, oldest first. The rest may be expired."""
        versions = []
        remaining = self._versions.newest_first()
        while version := next(remaining, None):
            versions.insert(0, version)
            if version.first < version.number:
                remaining = self._versions.newest_first(below=version.first)
        return versions

    def _rows_of(self, versions: list[Version], key_filter: RowFilter) -> DataFrame:
        if not versions:
            return empty_table(self._spark, self.schema)
        rows = self._spark.read.load(
            [version.path for version in versions],
            format=self._file_format,
            schema=to_ddl({**self.schema, VERSION_COLUMN: "bigint"}),
            basePath=self.path,
        ).transform(key_filter)
        if any(version.kind == UPSERT for version in versions[1:]):
            version_window = Window.partitionBy(*self.keys).orderBy(
                desc(VERSION_COLUMN)
            )
            rows = rows.withColumn("age", rank().over(version_window)).where("age = 1")
        return rows.select(*self.schema)

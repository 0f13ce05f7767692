"""Read Parquet input tables by name."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.folders import Folder
from rainledger.sources.schemas import TABLES, to_ddl, empty_table


class Tables(Protocol):
    """A mapping from table name to DataFrame. A plain dict satisfies this protocol."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


class ParquetTables:
    """Lazily loaded tables, stored as ``<name>.parquet`` files or folders under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, str(path))

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._spark.read
        if name in TABLES:
            reader = reader.schema(to_ddl(TABLES[name]))
        return reader.parquet(self._location(name).path)

    def __contains__(self, name: str) -> bool:
        return self._location(name).exists()

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist yet."""
        return self[name] if name in self else empty_table(self._spark, TABLES[name])

    def _location(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"


def parquet_location(df: DataFrame) -> str | None:
    """Return the path if ``df`` is a full, untransformed scan of one Parquet path, else None."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    root_paths = plan.relation().location().rootPaths()
    if root_paths.size() != 1:
        return None
    path = root_paths.head().toString()
    source_df = df.sparkSession.read.parquet(path)
    matches_source = source_df.schema == df.schema and set(
        source_df.inputFiles()
    ) == set(df.inputFiles())
    return path if matches_source else None

"""Read and write the seven marketplace exports as CSV files with headers."""

from collections.abc import Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, when

from rainledger.functions.parsing import parse_whole_number
from rainledger.sources.csv_files import field_named, read_csv_fields
from rainledger.sources.folders import Folder
from rainledger.sources.schemas import SOURCES, Schema

# Strings that export tools write for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# RFC 4180 quoting with no whitespace trimming. An empty field is null and "" is an empty string;
# Spark distinguishes them only if nullValue is a sentinel that never occurs in the data.
READ_OPTIONS = {"header": True, "escape": '"', "nullValue": "\uffff\uffff"}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip files are not splittable, so cap the records per file to keep reads parallel.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


class CsvSource(NamedTuple):
    """A source's typed rows, plus the file, line number and text of each malformed record."""

    rows: DataFrame
    rejected: DataFrame


class CsvTables:
    """Reader for the declared source tables, stored as CSV files or folders under one path.

    Each table is read from ``<name>.csv`` unless overridden in ``file_names``. Malformed records
    are excluded and available through :meth:`rejected`. Tables stay valid while ``scratch`` exists
    and the files do not change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        missing_markers: Collection[str] = MISSING_MARKERS,
        file_names: Mapping[str, str] | None = None,
        scratch: Folder | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, str(path))
        self._missing_markers = missing_markers
        self._file_names = file_names or {}
        self._scratch = scratch
        self._opened: dict[str, CsvSource] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = self._location(name).path
            scratch = self._scratch and self._scratch / name
            self._opened[name] = read_csv_source(
                self._spark, path, SOURCES[name], self._missing_markers, scratch
            )
        return self._opened[name].rows

    def __contains__(self, name: str) -> bool:
        return name in SOURCES and self._location(name).exists()

    def rejected(self) -> DataFrame:
        """Return the malformed records from all tables read so far."""
        return reduce(
            DataFrame.union, (source.rejected for source in self._opened.values())
        )

    def _location(self, name: str) -> Folder:
        return self._folder / self._file_names.get(name, f"{name}.csv")


def read_csv_source(
    spark: SparkSession,
    path: str,
    schema: Schema,
    missing_markers: Collection[str] = MISSING_MARKERS,
    scratch: Folder | None = None,
) -> CsvSource:
    """Read the schema's columns by name. Missing columns and unparsable values become null.

    Each file under ``path`` has its own header, which must include the table's key (the schema's
    first column). Otherwise this raises ``ValueError`` rather than returning rows of nulls.
    """
    key = next(iter(schema))
    headers, records = read_csv_fields(spark, path, key, scratch)
    if invalid := headers.where(~array_contains("names", key).eqNullSafe(True)).first():
        raise ValueError(
            f"{invalid.file_name} has no column {key}; its header names {invalid.names}"
        )

    def parse_column(name: str, dtype: str) -> Column:
        if dtype == "string":
            return null_if_marked(col(name), missing_markers)
        if dtype == "bigint":
            return parse_whole_number(col(name))
        return col(name).try_cast(dtype)

    string_df = records.where("not rejected").select(
        *(field_named(n).alias(n) for n in schema)
    )
    return CsvSource(
        string_df.select(
            *(parse_column(name, dtype).alias(name) for name, dtype in schema.items())
        ),
        records.where("rejected").select("file_name", "line_number", "record_text"),
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    missing_markers: Collection[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return the typed rows from :func:`read_csv_source`.

    Raises ``ValueError`` with the file and line number if any record is malformed.
    """
    rows, rejected = read_csv_source(spark, path, schema, missing_markers)
    if invalid := rejected.first():
        raise ValueError(
            f"{invalid.file_name} has a broken record on line {invalid.line_number}"
        )
    return rows


def write_csv_table(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV that round-trips through :func:`read_csv_table` with empty ``missing_markers``."""
    string_df = df.selectExpr(*(f"cast(`{name}` as string)" for name in df.columns))
    string_df.write.options(**(_GZIP_OPTIONS if compressed else {})).csv(
        path, **WRITE_OPTIONS
    )


def null_if_marked(text: Column, markers: Collection[str] = MISSING_MARKERS) -> Column:
    return when(~text.isin(*markers), text) if markers else text

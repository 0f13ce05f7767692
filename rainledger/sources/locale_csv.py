"""Read and write CSV files that Brazilian-locale BI tools can open without type errors.

Every file is UTF-8, starts with a byte-order mark (BOM) and a header, and uses ';' as the field
delimiter and ',' as the decimal separator.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
)

from rainledger.functions.locale_text import from_locale_text, to_locale_text
from rainledger.sources.csv_sources import READ_OPTIONS, WRITE_OPTIONS
from rainledger.sources.schemas import Schema, to_ddl

SEPARATOR = ";"
BYTE_ORDER_MARK = "\ufeff"

_READ_OPTIONS = {**READ_OPTIONS, "sep": SEPARATOR, "multiLine": True}


def write_locale_csv(table: DataFrame, path: str) -> int:
    """Write CSV files to a new folder, preserving row order, and return the row count."""
    # Spark cannot write a BOM, so prepend it to the first column name, which starts every file.
    first_column, *other_columns = table.columns
    string_df = table.select(
        *(to_locale_text(col(field.name), field.dataType) for field in table.schema)
    ).toDF(BYTE_ORDER_MARK + first_column, *other_columns)
    observation = Observation()
    observed = string_df.observe(observation, count("*").alias("rows"))
    observed.write.csv(path, sep=SEPARATOR, **WRITE_OPTIONS)
    return observation.get["rows"]


def read_locale_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read files whose columns exactly match ``schema``. Use string types to get the raw text."""
    df = spark.read.csv(
        path, schema=to_ddl(dict.fromkeys(schema, "string")), **_READ_OPTIONS
    )
    return df.select(
        *(
            from_locale_text(col(name), dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def inspect_locale_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return a one-row summary of the files: ``row_count``, ``header_line`` and ``has_bom``."""
    header_line = SEPARATOR.join(spark.read.csv(path, **_READ_OPTIONS).columns)
    # Latin-1 maps each byte to one character, so the BOM is not stripped during decoding.
    latin1_bom = BYTE_ORDER_MARK.encode().decode("latin-1")
    options = {**_READ_OPTIONS, "header": False, "encoding": "ISO-8859-1"}
    records = spark.read.csv(path, schema="first_field string", **options).select(
        col("_metadata.file_name").alias("file"),
        monotonically_increasing_id().alias("position"),
        col("first_field").startswith(latin1_bom).eqNullSafe(True).alias("is_marked"),
    )
    file_stats = records.groupBy("file").agg(
        (count("*") - 1).alias("rows"), min_by("is_marked", "position").alias("has_bom")
    )
    return file_stats.agg(
        F.sum("rows").alias("row_count"),
        lit(header_line).alias("header_line"),
        bool_and("has_bom").alias("has_bom"),
    )

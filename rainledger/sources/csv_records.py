"""Parse raw CSV records from other storefronts, each paired with its source file's header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from rainledger.functions.parsing import (
    csv_fields,
    parse_csv_header,
    parse_decimal,
    parse_timestamp,
    parse_whole_number,
)
from rainledger.sources.csv_files import field_named
from rainledger.sources.csv_sources import null_if_marked
from rainledger.sources.schemas import MONEY, SOURCES

DATASET_SCHEMAS = {
    "orders": SOURCES["shop_orders"],
    "items": SOURCES["order_items"],
    "payments": SOURCES["order_payments"],
    "reviews": SOURCES["order_reviews"],
}

_CONVERSIONS = {
    "string": null_if_marked,
    "bigint": parse_whole_number,
    "timestamp_ntz": parse_timestamp,
    MONEY: parse_decimal,
}


def parse_records(records: DataFrame, dataset: str) -> DataFrame:
    """Deduplicate the records of ``dataset`` and parse them into typed rows.

    A record is ``rejected`` if it is empty, has an unclosed quote or has more fields than its
    header. Rejected records keep their ``record_text`` and have null data columns. An unparsable
    value becomes null without rejecting the record. Headers are resolved per row, so files with
    different layouts are processed in a single pass.
    """
    tokenized = (
        records.where(col("dataset") == dataset)
        .select("record_id", "file_name", "header_line", "record_text")
        .distinct()
        .withColumns(
            {
                "names": parse_csv_header(col("header_line")),
                "fields": csv_fields(col("record_text")),
            }
        )
    )
    fits_header = array_size("fields") <= array_size("names")
    is_valid = ((col("record_text") != "") & fits_header).eqNullSafe(True)
    schema = DATASET_SCHEMAS[dataset]
    string_df = tokenized.select(
        "record_id",
        (~is_valid).alias("rejected"),
        *(when(is_valid, field_named(name)).alias(name) for name in schema),
        "file_name",
        when(~is_valid, col("record_text")).alias("record_text"),
    )
    return string_df.withColumns(
        {name: _CONVERSIONS[dtype](col(name)) for name, dtype in schema.items()}
    )

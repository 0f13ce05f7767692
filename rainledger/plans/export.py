"""Export stage: write the star schema as locale-formatted CSV, plus a validation summary."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from rainledger.functions.dates import iso_date
from rainledger.functions.numbers import (
    as_double,
    quotient,
    round_half_even,
    sum_money,
    zero_if_null,
)
from rainledger.operators.fact import FACT_SCHEMA, select_published_columns
from rainledger.operators.star import DEFAULT_CALENDAR, Calendar, build_star_schema
from rainledger.plans.concurrency import run_concurrently
from rainledger.plans.enrich import store_enriched
from rainledger.plans.progress import ProgressCallback, log_progress
from rainledger.sources.locale_csv import read_locale_csv, write_locale_csv
from rainledger.sources.schemas import to_ddl
from rainledger.sources.versions import Versions

SUMMARY_INPUTS = (
    "order_revenue",
    "ticket_medio",
    "is_rainy",
    "temp_mean_c",
    "purchase_date",
)

# The fields of summary.json, in order.
SUMMARY_SCHEMA = {
    "total_orders": "bigint",
    "total_revenue_brl": "double",
    "avg_ticket_brl": "double",
    "rainy_orders_pct": "double",
    "cities_with_weather": "bigint",
    "date_range_start": "string",
    "date_range_end": "string",
    "exported_at": "string",
}


def export_star(
    orders: DataFrame,
    output_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    attachments: Mapping[str, DataFrame] | None = None,
    progress: ProgressCallback = log_progress,
) -> str:
    """Publish a new version of the export and return its directory.

    The export contains the five tables as ``<name>.csv``, ``summary.json``, any ``attachments``
    as JSON Lines, and the fact table as ``fact_orders.parquet`` for reporting. It supersedes the
    previous version only after all writes succeed.
    """
    spark = orders.sparkSession
    versions = Versions(spark, output_dir)
    version_dir = versions.draft()

    fact = store_enriched(
        select_published_columns(orders),
        (version_dir / "fact_orders.parquet").path,
        progress,
    )
    padded_fact = fact.withColumns(
        {
            name: lit(None).cast(FACT_SCHEMA[name])
            for name in FACT_SCHEMA.keys() - fact.columns
        }
    )
    tables = build_star_schema(padded_fact, calendar).in_display_order()._asdict() | {
        "fact_orders": fact
    }
    write_tasks = {
        name: partial(write_locale_csv, table, (version_dir / f"{name}.csv").path)
        for name, table in tables.items()
    }
    for name, table in {
        "summary": summarize(padded_fact),
        **(attachments or {}),
    }.items():
        write_tasks[name] = partial(
            write_json, table, (version_dir / f"{name}.json").path
        )
    results = run_concurrently(spark, write_tasks)

    versions.publish(version_dir, "export")
    progress("rows exported", {name: results[name] for name in tables})
    return version_dir.path


def get_latest_export_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest published export."""
    return Versions(spark, output_dir).latest("export")


def read_exported_fact(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the fact table from the exported CSV files, as a BI tool would."""
    return read_locale_csv(spark, f"{export_dir}/fact_orders.csv", FACT_SCHEMA)


def read_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    return spark.read.json(f"{export_dir}/summary.json", schema=to_ddl(SUMMARY_SCHEMA))


def summarize(fact: DataFrame, exported_at: datetime | None = None) -> DataFrame:
    """Aggregate the fact table into a single row of validation metrics.

    ``cities_with_weather`` counts orders with a non-null temperature; dashboards rely on the name.
    """
    rainy_pct = quotient(100 * count_if("is_rainy"), count("*"))
    return fact.agg(
        count("*").alias("total_orders"),
        as_double(zero_if_null(sum_money(col("order_revenue")))).alias(
            "total_revenue_brl"
        ),
        round_half_even(avg("ticket_medio"), 2).alias("avg_ticket_brl"),
        round_half_even(rainy_pct, 1).alias("rainy_orders_pct"),
        count("temp_mean_c").alias("cities_with_weather"),
        iso_date(F.min("purchase_date")).alias("date_range_start"),
        iso_date(F.max("purchase_date")).alias("date_range_end"),
        lit((exported_at or datetime.now()).isoformat()).alias("exported_at"),
    )


def write_json(table: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    table.write.json(path, ignoreNullFields=False)

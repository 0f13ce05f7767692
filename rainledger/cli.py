"""Weather-aware sales analytics: batch runs, reports, ingestion and streams."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainledger.measures import MEASURE_NAMES
from rainledger.operators.star import DEFAULT_CALENDAR, Calendar
from rainledger.plans import full_run
from rainledger.plans.ingest import ingest_files, ingest_records
from rainledger.queries import discover_queries
from rainledger.queries.dashboard import measure_explorer
from rainledger.session import build_session
from rainledger.sources import caches
from rainledger.sources.csv_records import DATASET_SCHEMAS
from rainledger.sources.tables import ParquetTables
from rainledger.streaming import caches as cache_streams
from rainledger.streaming import orders as order_streams
from rainledger.streaming.batches import (
    FILES_PER_BATCH,
    AVAILABLE_NOW_TRIGGER,
    read_landing,
)

# Stream name -> (source table, streaming job, function that opens the target table).
ORDER_STREAMS = {
    "enriched-orders": (
        "shop_orders",
        order_streams.enrich_orders,
        order_streams.enriched_orders_table,
    ),
    "daily-sales": (
        "shop_orders",
        order_streams.total_daily_sales,
        order_streams.daily_sales_table,
    ),
    "review-scores": (
        "order_reviews",
        order_streams.score_reviews,
        order_streams.review_scores_table,
    ),
}
CACHE_STREAMS = {
    "coordinates": (
        "geocode_responses",
        cache_streams.upsert_coordinates,
        caches.coordinate_cache,
    ),
    "weather": (
        "weather_responses",
        cache_streams.upsert_weather,
        caches.weather_store,
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _parser().parse_args(argv)
    if options.command == "list":
        _list_available()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rainledger").setLevel(logging.INFO)
    options.action(spark or build_session(options.master), options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rainledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the queries and the measures.")

    def add_command(name: str, action, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    calendar_parser = argparse.ArgumentParser(add_help=False)
    for bound in ("start", "end"):
        default = getattr(DEFAULT_CALENDAR, bound)
        calendar_parser.add_argument(
            f"--calendar-{bound}", type=date.fromisoformat, default=default
        )
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--data", required=True, help="folder of Parquet tables, or an export"
    )
    io_parser.add_argument("--save", help="new Parquet folder for the whole result")
    io_parser.add_argument(
        "--rows", type=int, default=50, help="rows to print unless saving"
    )

    add_arg = add_command("run", _run, calendar_parser)
    add_arg("--input", required=True, help="folder of the seven CSV sources")
    add_arg(
        "--files",
        nargs="*",
        default=[],
        metavar="TABLE=FILE",
        help="if not <table>.csv",
    )
    add_arg(
        "--cache",
        required=True,
        help="folder of the coordinate cache and the weather store",
    )
    add_arg("--output", required=True, help="folder of the exports")
    add_arg(
        "--responses", help="folder of the landed responses, if not the input folder"
    )
    add_arg("--max-cities", type=int, help="make requests for only this many cities")
    add_arg(
        "--weather-commits",
        type=int,
        default=1,
        help="store new weather in this many parts",
    )

    add_arg = add_command("query", _run_query, io_parser)
    add_arg("name", choices=list(discover_queries()), metavar="name")

    add_arg = add_command("explore", _run_explore, io_parser, calendar_parser)
    add_arg("measures", nargs="+", choices=MEASURE_NAMES, metavar="measure")
    add_arg("--by", nargs="*", default=[], metavar="COLUMN")
    add_arg(
        "--where",
        nargs="*",
        default=[],
        metavar="COLUMN=VALUE",
        help="repeat to allow more",
    )

    add_arg = add_command("ingest", _run_ingest)
    add_arg("dataset", choices=list(DATASET_SCHEMAS))
    add_arg("--data", required=True, help="folder that holds csv_records.parquet")
    add_arg("--output", required=True)

    add_arg = add_command("ingest-files", _run_ingest_files)
    add_arg("--input", required=True, help="a CSV file or a folder of them")
    add_arg("--output", required=True)

    add_arg = add_command("import-caches", _run_import_caches)
    add_arg("--cache", required=True)
    add_arg("--coordinates", help="JSON files, each an object keyed by city")
    add_arg("--weather", help="Parquet files of daily weather")

    add_arg = add_command("stream", _run_stream)
    add_arg("job", choices=[*ORDER_STREAMS, *CACHE_STREAMS])
    add_arg("--landing", required=True, help="folder in which Parquet files arrive")
    add_arg("--table", required=True, help="folder of the table to maintain")
    add_arg(
        "--data", help="folder of the static tables, for streams of orders and reviews"
    )
    add_arg("--files-per-batch", type=int, default=FILES_PER_BATCH)
    add_arg("--every", help="keep running at this interval, such as '1 minute'")
    return parser


def _list_available() -> None:
    print("Queries:")
    for name, query in discover_queries().items():
        print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")
    print("Measures:", *MEASURE_NAMES, sep="\n  ")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the whole batch, from CSV sources to the exported star schema."""
    export_dir = full_run.run(
        spark,
        options.input,
        options.cache,
        options.output,
        file_names=dict(pair.split("=", 1) for pair in options.files),
        responses_dir=options.responses,
        max_cities=options.max_cities,
        weather_commits=options.weather_commits,
        calendar=Calendar(options.calendar_start, options.calendar_end),
    )
    print(export_dir)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate measures under a grouping and filters."""
    filters = {}
    for condition in options.where:
        column, _, value = condition.partition("=")
        filters.setdefault(column, []).append(value or None)
    calendar = Calendar(options.calendar_start, options.calendar_end)
    result = measure_explorer(
        spark, options.data, options.measures, options.by, filters, calendar
    )
    _write_or_show(result, options)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse landed CSV records into a typed table and a quarantine."""
    records = ParquetTables(spark, options.data)["csv_records"]
    ingest_records(records, options.dataset, options.output)


def _run_ingest_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split whole CSV files into accepted and quarantined records."""
    ingest_files(spark, options.input, options.output).counts.show(truncate=False)


def _run_import_caches(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add coordinates and weather kept by another tool to a cache folder."""
    cache, store = full_run.open_caches(spark, options.cache)
    if options.coordinates:
        coordinates = caches.read_coordinate_objects(spark, options.coordinates)
        print(caches.import_coordinates(cache, coordinates), "cities imported")
    if options.weather:
        weather = caches.read_weather_files(spark, options.weather)
        print(caches.import_weather(store, weather), "days imported")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply newly landed files to a table, resuming where the last call ended."""
    source_table, job, open_table = (ORDER_STREAMS | CACHE_STREAMS)[options.job]
    inputs = [
        read_landing(spark, options.landing, source_table, options.files_per_batch)
    ]
    if options.job in ORDER_STREAMS:
        if not options.data:
            raise SystemExit(f"The stream {options.job} needs --data")
        inputs.append(ParquetTables(spark, options.data))
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    job(*inputs, open_table(spark, options.table), trigger).awaitTermination()


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)

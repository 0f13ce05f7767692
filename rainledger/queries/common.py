"""Helpers shared by the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rainledger.measures import evaluate, fact_columns
from rainledger.measures.slicing import Filters
from rainledger.operators.fact import load_fact
from rainledger.operators.star import DEFAULT_CALENDAR, Calendar
from rainledger.sources.tables import ParquetTables


def read_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given fact columns for all delivered orders in ``data_dir``."""
    return load_fact(ParquetTables(spark, data_dir), columns)


def build_report(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Evaluate measures over ``data_dir``, reading only the required tables and columns."""
    fact = read_fact(spark, data_dir, *fact_columns(measures, by, where))
    return evaluate(fact, measures, by, where, calendar)

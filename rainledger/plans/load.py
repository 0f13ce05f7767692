"""Load stage: combine the seven source tables into one row per delivered order."""

from functools import partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators.audits import profile_orders
from rainledger.operators.fact import build_fact
from rainledger.plans.concurrency import run_concurrently
from rainledger.plans.progress import ProgressCallback, log_progress
from rainledger.sources.schemas import SOURCES
from rainledger.sources.scratch import materialize
from rainledger.sources.tables import Tables

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_city",
    "customer_state",
    "order_revenue",
    "order_freight",
    "items_count",
    "main_category",
    "total_payment",
    "installments",
    "payment_type",
    "review_score",
    "purchase_date",
    "purchase_year",
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "is_weekend",
    "delivery_delay_days",
)


def load_orders(
    spark: SparkSession,
    sources: Tables,
    path: str | None = None,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Aggregate the sources per order, materialize them and report size, dates and cities.

    Downstream stages read the materialized result, so the sources are joined only once.
    """
    # Open sources concurrently: each CSV runs Spark jobs to validate lines and locate records.
    tables = run_concurrently(
        spark, {name: partial(getitem, sources, name) for name in SOURCES}
    )
    orders = materialize(build_fact(tables, ORDER_COLUMNS), path, compact=True)
    progress("orders loaded", profile_orders(orders).first().asDict())
    return orders

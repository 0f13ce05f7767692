"""Check physical plans for table and column pruning, predicate pushdown and extra shuffles."""

import re

import pytest

from rainledger.measures import evaluate
from rainledger.operators.fact import build_fact
from rainledger.queries import per_order, sales
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.scratch import materialize
from rainledger.sources.tables import ParquetTables
from rainledger.streaming import orders
from rainledger.streaming.batches import MicroBatch, read_landing
from tests.awkward_tables import generate_edge_case_rows
from tests.builders import final_plan, write_table


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", final_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_report_scans_only_required_tables_and_columns(spark, sample_dir):
    assert get_scanned_columns(sales.sales_by_weather(spark, sample_dir)) == [
        {"order_id", "customer_id", "order_status", "order_purchase_timestamp"},
        {"customer_id", "customer_city"},
        {"customer_city", "weather_date", "temp_mean_c", "rain_mm"},
        {"order_id", "order_item_id", "price"},
    ]


def test_filters_are_pushed_down_unless_overridden_by_measure(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    fact_df = per_order.fact_orders(spark, sample_dir)
    assert "EqualTo(order_status,delivered)" in final_plan(fact_df)

    filters = {"region": ["Sul"], "is_rainy": [False]}
    plan = final_plan(
        evaluate(materialize(fact_df), ["rainy_revenue"], ["season"], filters)
    )
    assert "EqualTo(region,Sul)" in plan and "EqualTo(is_rainy" not in plan
    assert plan.count("Exchange") == 1


def test_each_table_is_shuffled_by_order_id_only_once(spark, sample_dir, as_if_large):
    plan = final_plan(build_fact(ParquetTables(spark, sample_dir)))
    assert plan.count("FileScan") == 9
    assert plan.count("Exchange hashpartitioning(order_id") == 4


def test_large_table_is_semi_joined_to_batch_before_shuffle(
    spark, tmp_path, as_if_large
):
    table = KeyedTable(spark, tmp_path, {"id": "bigint"}, ["id"])
    for _ in range(2):
        table.upsert(spark.range(1000))
    batch = MicroBatch(0)
    filtered_df = batch.stored(table, spark.range(3))
    plan = final_plan(filtered_df)
    batch.release()
    assert filtered_df.count() == 3
    assert plan.index("Exchange hashpartitioning(id") < plan.index("LeftSemi")


def find_scan_consumers(node, consumer: str = "") -> list[tuple[str, str]]:
    """Pair each scan with the first downstream operator that does more than project or filter."""
    name, children = node.nodeName(), node.children()
    if name == "InMemoryTableScan":
        return find_scan_consumers(node.relation().cachedPlan(), consumer)
    if name.startswith("Scan"):
        return [(node.simpleString(100), consumer)]
    if not re.match(
        "Project|Filter|ColumnarToRow|InputAdapter|WholeStageCodegen", name
    ):
        consumer = node.simpleString(100)
    child_scans = (
        find_scan_consumers(children.apply(n), consumer) for n in range(children.size())
    )
    return sum(child_scans, [])


@pytest.mark.parametrize(
    "source, job, open_table",
    [
        ("shop_orders", orders.enrich_orders, orders.enriched_orders_table),
        ("shop_orders", orders.total_daily_sales, orders.daily_sales_table),
        ("order_reviews", orders.score_reviews, orders.review_scores_table),
    ],
)
def test_micro_batch_does_not_shuffle_or_aggregate_static_tables(
    spark, awkward_dir, tmp_path, as_if_large, configure, source, job, open_table
):
    configure({"spark.sql.adaptive.enabled": "false"})
    target = open_table(spark, tmp_path / "table")
    scans = []

    def capture_scans(df, batch_id):
        scans.extend(find_scan_consumers(df._jdf.queryExecution().executedPlan()))

    target.insert = target.upsert = capture_scans
    write_table(
        tmp_path / "landing" / "1.parquet", source, generate_edge_case_rows()[source]
    )
    stream_df = read_landing(spark, tmp_path / "landing", source)
    job(stream_df, ParquetTables(spark, awkward_dir), target).awaitTermination()

    static_scans = [(scan, consumer) for scan, consumer in scans if "FileScan" in scan]
    assert static_scans and all(
        "Bucketed: true" in scan and "LeftSemi" in consumer
        for scan, consumer in static_scans
    )

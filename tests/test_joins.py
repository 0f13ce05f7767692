"""Test the salted join, as-of join and global row numbering against brute-force results."""

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from rainledger.operators.asof import first_event_within
from rainledger.operators.fact import build_fact
from rainledger.operators.joins import (
    HotKeyEstimator,
    salt_columns_for_duplicates,
    estimate_hot_keys,
    lookup_join,
)
from rainledger.operators.ordering import with_global_row_number
from rainledger.sources.scratch import materialize
from rainledger.sources.sizes import input_bytes, some_files
from rainledger.sources.tables import ParquetTables
from tests.builders import (
    collect_row_counts,
    final_plan,
    make_df,
    physical_plan,
    collect_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def assert_balanced(df, expected_count: int) -> None:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    assert sum(sizes) == expected_count
    assert max(sizes) < 1.4 * expected_count / len(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, null_safe):
    keys = ["hot"] * 40 + [None] * 30 + ["orphan"] * 20 + ["cold", "rare"]
    labels = {"hot": "h", "cold": "c", "unused": "u", None: "n"}
    df = make_df(spark, {"id": "bigint", "key": "string"}, enumerate(keys))
    lookup_df = make_df(spark, {"key": "string", "label": "string"}, labels.items())
    joined_df = lookup_join(df, lookup_df, ["key"], ["id"], how, null_safe)

    label_by_id = {
        n: labels.get(key) if key or null_safe else None for n, key in enumerate(keys)
    }
    expected = [
        (n, keys[n], label)
        for n, label in label_by_id.items()
        if label or how == "left"
    ]
    columns = ["id", "key"] if how == "left_semi" else ["id", "key", "label"]
    assert sorted(joined_df.columns) == columns
    assert sorted(collect_rows(joined_df.select(columns))) == [
        row[: len(columns)] for row in expected
    ]
    assert "_salt" in final_plan(joined_df)


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salting_balances_partitions_with_many_duplicate_rows(
    spark, configure, hot_key
):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 1_200_000, numPartitions=96).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 50000) as key", "if(id % 3 = 0, 0, id) as id"
    )
    lookup_df = spark.range(50_000).selectExpr("id as key", "-id as label")
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], salt_columns_for_duplicates("id")
    )
    assert_balanced(joined_df, 1_200_000)


def test_hot_keys_are_estimated_from_file_sample(spark, tmp_path, monkeypatch):
    source_df = spark.range(0, 2_400_000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, 0, id) as key"
    )
    df = (
        materialize(source_df, str(tmp_path / "rows"))
        .where("key >= 0")
        .withColumn("n", lit(1))
    )
    probe_bytes = input_bytes(df) // 4
    sampled_files = {
        name
        for (name,) in collect_row_counts(
            some_files(df, probe_bytes).select("_metadata.file_name")
        )
    }
    assert 0 < len(sampled_files) < 35
    for path in (tmp_path / "rows").glob("part-*"):
        if path.name not in sampled_files:
            path.write_text("made unreadable for the test")

    monkeypatch.setattr("rainledger.operators.joins.PROBE_BYTES", probe_bytes)
    assert (
        estimate_hot_keys(df, ["key"]).keys()
        == estimate_hot_keys(source_df, ["key"]).keys()
        != set()
    )
    (estimate,) = HotKeyEstimator(df, ["key"]).rows(["key"]).values()
    assert estimate == pytest.approx(4 * len(sampled_files) * 800_000 / 60, rel=0.15)


def test_lookup_join_respects_broadcast_threshold(spark, configure):
    df = spark.range(100_000).selectExpr("id", "id as key")
    lookup_df = spark.range(1000).toDF("key")
    assert "Broadcast" in final_plan(lookup_join(df, lookup_df, ["key"], ["id"]))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    assert "Broadcast" not in final_plan(lookup_join(df, lookup_df, ["key"], ["id"]))


@pytest.mark.parametrize(
    "hot_day, buyer", [("0", "id"), ("0", "1"), ("id % 700", "id")]
)
def test_weather_join_is_salted_only_when_city_date_key_is_skewed(
    spark, configure, hot_day, buyer
):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    ids_df = spark.range(0, 1_200_000, numPartitions=8)
    tables = {
        "shop_orders": ids_df.selectExpr(
            "id as order_id",
            f"if(id % 3 = 0, {buyer}, id) as customer_id",
            "'delivered' as order_status",
            f"date '2017-01-01' + int(if(id % 3 = 0, {hot_day}, id % 700)) as purchase_date",
        ),
        "shop_customers": ids_df.selectExpr(
            "id as customer_id", "string(if(id % 3 = 0, 0, id % 5000)) as customer_city"
        ),
        "daily_weather": make_df(
            spark, "daily_weather", [("0", date(2017, 1, 1), 30, 20, 25, 0)]
        ),
    }
    joined_df = build_fact(tables, ["order_id", "rain_mm"])
    assert_balanced(joined_df, 1_200_000)
    assert bool(re.search(r"purchase_date#\d+, _salt", physical_plan(joined_df))) == (
        hot_day == "0"
    )


def test_build_fact_samples_each_table_once_without_running_joins(
    spark, awkward_dir, as_if_large, monkeypatch
):
    sampled_inputs = []

    def some_files_spy(df, max_bytes):
        sampled_inputs.append([name.rpartition("/")[2] for name in df.inputFiles()])
        return some_files(df, max_bytes)

    monkeypatch.setattr("rainledger.operators.joins.some_files", some_files_spy)
    build_fact(ParquetTables(spark, awkward_dir))
    table_names = ("order_items", "products", "shop_customers", "shop_orders")
    assert sorted(sampled_inputs) == [[f"{name}.parquet"] for name in table_names]


@pytest.mark.parametrize("seconds", [3600, 700])
def test_asof_join_matches_brute_force(spark, seconds):
    rng = random.Random(seconds)
    start = datetime(2017, 10, 14, 20)

    def generate_city_and_timestamp():
        offset = timedelta(
            seconds=100 * rng.randrange(400), microseconds=rng.randrange(2)
        )
        return rng.choice(["a", "a", "b", None]), rng.choice(
            [start + offset] * 20 + [None]
        )

    purchases = [generate_city_and_timestamp() for _ in range(1500)]
    events = [(*generate_city_and_timestamp(), rng.randrange(1000)) for _ in range(60)]
    events += [(city, ts, event_id - 1) for city, ts, event_id in events[::3]] + events[
        ::4
    ]

    expected = []
    for city, purchase_ts in filter(all, set(purchases)):
        window_end = purchase_ts + timedelta(seconds=seconds)
        city_events = [
            (ts, event_id)
            for event_city, ts, event_id in events
            if event_city == city and ts
        ]
        candidates = [
            (ts, event_id)
            for ts, event_id in city_events
            if purchase_ts <= ts <= window_end
        ]
        expected += [(city, purchase_ts, *min(candidates))] if candidates else []

    matches_df = first_event_within(
        make_df(spark, {"city": "string", "bought": "timestamp_ntz"}, purchases),
        make_df(
            spark, {"city": "string", "seen": "timestamp_ntz", "id": "bigint"}, events
        ),
        ["city"],
        "bought",
        "seen",
        seconds,
    )
    assert sorted(collect_rows(matches_df)) == sorted(expected)
    assert "Join" not in final_plan(matches_df)


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_global_row_number(spark.range(5000).repartition(5), desc("id"))
    assert len(numbered_df.inputFiles()) > 1
    assert collect_row_counts(numbered_df) == {(n, 5000 - n): 1 for n in range(5000)}

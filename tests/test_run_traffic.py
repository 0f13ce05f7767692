"""Test the shuffle and write volume of the batch pipeline steps."""

from pyspark.sql.functions import col

from rainledger.operators import joins
from rainledger.plans import full_run
from rainledger.sources.caches import import_coordinates
from tests.builders import collect_row_counts, final_plan
from tests.marketplace import write_marketplace
from tests.traffic import task_traffic


def test_prefilter_avoids_shuffling_unmatched_lookup_rows(spark, as_if_large):
    join_keys = ["city", "day"]
    lookup_df = spark.range(20_000).selectExpr(
        "string(id % 100) as city", "id div 100 as day", "id"
    )
    orders_df = lookup_df.where("id % 199 = 0").select(*join_keys)
    with task_traffic(spark) as metrics:
        actual = collect_row_counts(
            orders_df.join(
                joins.prefilter_lookup(lookup_df, join_keys, orders_df, join_keys),
                join_keys,
                "left",
            )
        )
    assert actual == collect_row_counts(lookup_df.where("id % 199 = 0"))
    assert metrics["rows_shuffled"] < 1_000


def test_prefilter_has_no_false_negatives_with_bitmap_collisions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 3)
    keys_df = spark.range(200).select((col("id") * 7).alias("key"))
    filtered_df = joins.prefilter_lookup(spark.range(2_000), ["id"], keys_df, ["key"])
    assert (
        collect_row_counts(keys_df)
        <= collect_row_counts(filtered_df)
        <= collect_row_counts(spark.range(2_000))
    )


def test_cache_is_broadcast_when_only_its_json_size_exceeds_threshold(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    run_dirs = (
        write_marketplace(tmp_path / "input"),
        str(tmp_path / "cache"),
        str(tmp_path / "out"),
    )
    cities_df = spark.range(5_000).selectExpr(
        "'city ' || id as customer_city", "1d lat", "2d lon"
    )
    import_coordinates(full_run.open_caches(spark, run_dirs[1])[0], cities_df)
    monkeypatch.setattr(
        full_run, "export_star", lambda fact_df, *_: final_plan(fact_df)
    )
    plan = full_run.run(spark, *run_dirs)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan

"""Tests for versioned directories, keyed tables and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.scratch import materialize, scratch_folder, get_scratch_root
from rainledger.sources.sizes import split_bytes
from rainledger.sources.tables import parquet_location
from rainledger.sources.versions import Versions
from tests.builders import collect_row_counts, make_df, collect_rows

SCHEMA = {"key": "string", "value": "bigint"}


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, file_format):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], file_format)
    table.insert(make_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)]))
    snapshot_df = table.read()
    assert (
        table.upsert(make_df(spark, SCHEMA, [("a", 5), (None, 6), ("é", 7), ("é", 8)]))
        == 4
    )

    assert set(collect_rows(table.read())) == {
        ("a", 5),
        ("b", 3),
        (None, 6),
        ("é", 7),
        ("é", 8),
    }
    assert snapshot_df.count() == 4


def test_compaction_preserves_rows_and_limits_versions_read(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], compact_after=3)
    for batch_id in range(7):
        table.upsert(
            make_df(spark, SCHEMA, [("same", batch_id), (f"k{batch_id}", 0)]).coalesce(
                1
            ),
            batch_id,
        )

    assert dict(collect_rows(table.read())) == {
        "same": 6,
        **{f"k{batch_id}": 0 for batch_id in range(7)},
    }
    assert len(table.read().inputFiles()) == 2
    assert table.ends_with_batch(6) and not table.ends_with_batch(7)


def test_compaction_merges_inserts_but_skips_much_larger_compacted_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rainledger.sources.versions.MARKERS_PER_FOLDER", 4)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], compact_after=2)
    for batch_id, row_count in enumerate([20_000, *[1] * 7]):
        batch_df = spark.range(row_count, numPartitions=1)
        table.insert(
            batch_df.selectExpr(f"concat({batch_id}, '/', id) as key", "id as value"),
            batch_id,
        )

    assert table.read().count() == table.read().distinct().count() == 20_007
    version_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert min(version_dirs) == "version=00000003" and len(version_dirs) <= 3
    assert table.ends_with_batch(7)


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    df = spark.range(0, 4, numPartitions=4).selectExpr(
        "string(id) as key", "id as value"
    )
    with pytest.raises(Exception, match="is not true"):
        table.insert(df.where(assert_true(col("value") < 3).isNull()), batch_id=0)
    assert table.read().isEmpty() and not table.ends_with_batch(0)

    table.insert(df, batch_id=0)
    assert collect_row_counts(table.read()) == collect_row_counts(df)


def test_empty_write_creates_no_version(spark, tmp_path):
    assert (
        KeyedTable(spark, tmp_path, SCHEMA, ["key"]).insert(make_df(spark, SCHEMA, []))
        == 0
    )
    assert list(tmp_path.iterdir()) == []


def test_latest_ignores_unpublished_versions(spark, tmp_path):
    versions = Versions(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        versions.latest()
    first_version = versions.draft()
    versions.publish(first_version, "export")
    versions.draft()
    assert versions.latest() == first_version.path


def test_scratch_folder_is_under_shared_root_and_deleted_on_exit(spark):
    with scratch_folder(spark, "test") as scratch:
        assert scratch.path.startswith(get_scratch_root(spark).path)
        assert materialize(spark.range(3), (scratch / "numbers").path).count() == 3
    assert get_scratch_root(spark).exists() and not scratch.exists()


@pytest.mark.parametrize(
    "text, size", [("64", 64), ("10b", 10), ("2k", 2048), ("3MB", 3 << 20)]
)
def test_split_bytes_parses_size_units(spark, configure, text, size):
    configure({"spark.sql.files.maxPartitionBytes": text})
    assert split_bytes(spark) == size


def test_parquet_location_resolves_only_for_untransformed_reads(spark, tmp_path):
    df = materialize(spark.range(3), str(tmp_path / "numbers"))
    assert parquet_location(df) == f"file:{tmp_path}/numbers"
    assert parquet_location(df.where("id > 0")) is None
    assert parquet_location(spark.range(3)) is None


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))

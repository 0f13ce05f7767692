"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> Folder:
    """Return the checkpoint folder. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rainledger-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return (get_scratch_root(spark) / _unique_name(label)).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = get_scratch_root(spark).create(_unique_name(label))
    try:
        yield folder
    finally:
        folder.discard()


def create_app_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a scratch folder that is deleted when the application exits."""
    folder = get_scratch_root(spark).create(_unique_name(label))
    folder.discard_at_exit()
    return folder


def materialize(
    df: DataFrame, path: str | None = None, compact: bool = False
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed only once.

    Unlike a cached DataFrame, the result survives executor loss, supports column pruning and
    has accurate size statistics for join planning. Without a ``path``, it is written to a new
    scratch folder that lasts until the application exits. ``compact`` uses Zstandard, which
    costs more CPU but, unlike the default codec, also compresses non-repetitive text.
    """
    spark = df.sparkSession
    if path is None:
        path = (create_app_scratch_folder(spark, "table") / "rows").path
    df.write.parquet(path, compression="zstd" if compact else None)
    return spark.read.schema(df.schema).parquet(path)


def in_buckets(df: DataFrame, keys: Sequence[str], *other_dfs: DataFrame) -> DataFrame:
    """Materialize ``df`` bucketed by ``keys``, so joins on those keys do not shuffle it.

    Uses one bucket per shuffle partition. Any ``other_dfs`` are appended sequentially, each
    with its own shuffle.
    """
    spark = df.sparkSession
    table_name = _unique_name("buckets").replace("-", "_")
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(setting)) for setting in limit_settings)
    path = (create_app_scratch_folder(spark, "table") / "rows").path
    for input_df in (df, *other_dfs):
        writer = input_df.repartition(num_buckets, *keys).write.bucketBy(
            num_buckets, *keys
        )
        writer.saveAsTable(table_name, "parquet", "append", path=path)
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved the bucket spec. Dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _unique_name(label: str) -> str:
    return f"rainledger-{label}-{uuid.uuid4().hex}"

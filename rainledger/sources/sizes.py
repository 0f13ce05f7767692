"""Planning helpers based on input size statistics, which are available without running a job."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, md5, when

# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 128 * 1024
ROW_WEIGHT = "_row_weight"


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``; very large if any size is unknown."""
    sources = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all inputs together stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _bytes_setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return input_bytes(df) <= threshold


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum size of an input split in bytes."""
    return _bytes_setting(spark, "spark.sql.files.maxPartitionBytes")


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input splits would leave most cores idle."""
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    num_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES)
    num_splits = size_bytes // split_bytes(spark) + 1
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df


def some_files(df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample files totaling about ``max_bytes`` for estimation, without opening the others.

    ``ROW_WEIGHT`` holds the number of input rows each sampled row represents. All rows are
    returned if the input is within ``max_bytes`` or has no file metadata.
    """
    fraction = max_bytes / max(input_bytes(df), 1)
    unsampled_df = df.withColumn(ROW_WEIGHT, lit(1.0))
    if fraction >= 1:
        return unsampled_df
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return unsampled_df
    # Always include large files: if there are only a few, sampling could miss them all.
    is_large_file = metadata["file_size"] > max_bytes / 10
    sampled_df = df.where(
        is_large_file | (crc32(md5(metadata["file_name"])) < fraction * 2**32)
    )
    return sampled_df.withColumn(
        ROW_WEIGHT, when(is_large_file, 1.0).otherwise(1 / fraction)
    )


def _bytes_setting(spark: SparkSession, name: str) -> int:
    """Parse a Spark size setting such as '-1', '4096b' or '10MB' into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)

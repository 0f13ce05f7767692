"""Assign global row numbers without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from rainledger.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, *order_by: Column | str, path: str | None = None
) -> DataFrame:
    """Add a 1-based ``position`` column sorted by ``order_by``, which must have no ties.

    Rows are numbered within each range partition, then offset by the row count of the preceding
    partitions. The sorted table is materialized first, at ``path`` if given, because sorting
    again could produce different partition boundaries.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns), path)
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_range"))
    # One row per shuffle partition, regardless of table size.
    offsets = sorted_df.groupBy("_range").agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias("position")
    )

"""A bounded forward as-of join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    make_dt_interval,
    struct,
)

from rainledger.functions.dates import wall_clock_seconds


def first_event_within(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    moment_time: str,
    event_time: str,
    seconds: int,
) -> DataFrame:
    """Match each distinct key and timestamp in ``left`` to the next event within ``seconds``.

    Both bounds are inclusive. Returns the keys, ``moment_time`` and the event's other columns;
    unmatched rows are dropped. Timestamp ties are broken by the lowest values of those columns.

    No row is ever paired with more than one event. Timestamps are grouped into buckets of width
    ``seconds``, each event is replicated into the preceding bucket, and one descending window per
    key and bucket finds every match. Both sides are first deduplicated by key and timestamp, so
    partition size is bounded by the timestamp resolution regardless of key skew.
    """
    event_columns = [
        event_time,
        *(name for name in events.columns if name not in (*keys, event_time)),
    ]
    bucket = floor(wall_clock_seconds(col("at")) / seconds)

    bucketed_left = (
        left.select(*keys, col(moment_time).alias("at"))
        .dropna()
        .distinct()
        .withColumn("bucket", bucket)
    )
    bucketed_events = (
        events.dropna(subset=[*keys, event_time])
        .groupBy(*keys, col(event_time).alias("at"))
        .agg(F.min(struct(*event_columns)).alias("event"))
        .withColumn("bucket", explode(array(bucket, bucket - 1)))
    )
    lookahead_window = Window.partitionBy(*keys, "bucket").orderBy(desc("at"))
    return (
        bucketed_left.unionByName(bucketed_events, allowMissingColumns=True)
        .withColumn("next", F.min("event").over(lookahead_window))
        .where(
            col("event").isNull()
            & (col("next")[event_time] <= _add_seconds("at", seconds))
        )
        .select(*keys, col("at").alias(moment_time), "next.*")
    )


def _add_seconds(time_column: str, seconds: int) -> Column:
    return col(time_column) + make_dt_interval(secs=lit(seconds))

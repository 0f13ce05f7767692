"""Spark task metrics for tests that assert limits on shuffle and output volume."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def task_traffic(spark):
    """Yield a Counter populated on exit with the block's shuffle rows and bytes and output rows."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages_newest_first():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
            rows_written=stage.outputRecords(),
        )

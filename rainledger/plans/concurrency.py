"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], object]]
) -> dict:
    """Run actions concurrently so small jobs do not leave the cluster idle, and return results by name."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}

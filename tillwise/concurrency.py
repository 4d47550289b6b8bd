"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 9


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run ``actions`` under the caller's job group and return their results in order.

    If an action fails, its exception is raised after all actions have finished.
    """
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(action))
            for action in actions
        ]
        return [future.result() for future in futures]

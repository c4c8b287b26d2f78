"""Submit independent Spark actions concurrently so that small jobs don't queue behind others."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor() as pool:
        inherit_job_group = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]

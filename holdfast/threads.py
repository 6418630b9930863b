"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on a few items, one thread each, so that straggler tasks do not leave the cluster idle.

    All actions finish before the first failure, if any, is raised. They inherit the caller's job group.
    """
    items = list(items)
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently using ``parallel_map``."""
    return parallel_map(lambda action: action(), actions)

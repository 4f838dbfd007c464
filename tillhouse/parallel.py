"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.settings import Settings

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Run ``job`` on every item concurrently, so small tables don't leave the cluster idle.

    Jobs inherit the caller's job group and tags. All jobs finish before the first exception, if
    any, is re-raised.
    """
    with ThreadPoolExecutor(Settings.of(spark).parallel_tables) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]

"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tastemesh.runtime.limits import Limits
from tastemesh.runtime.scratch import get_shared_folder

T = TypeVar("T")
R = TypeVar("R")

_MAX_CONCURRENCY = 12


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)


def parallel_map(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    bytes_per_item: int = 0,
) -> list[R]:
    """Apply ``func`` to each item concurrently to use idle cores, returning results in order.

    Spark builds every broadcast on the driver. If each call may broadcast ``bytes_per_item``,
    concurrency is capped to keep the combined size within the broadcast limit.
    """
    max_workers = (
        Limits.of(spark).broadcast_bytes // bytes_per_item
        if bytes_per_item
        else _MAX_CONCURRENCY
    )
    get_shared_folder(spark)
    with ThreadPoolExecutor(min(max(max_workers, 1), _MAX_CONCURRENCY)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

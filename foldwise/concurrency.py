"""Submit independent Spark actions concurrently so that short ones do not leave the cluster idle."""

import statistics
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENCY_CONFIG_KEY = "spark.foldwise.concurrentActions"
DEFAULT_CONCURRENCY = 8
# Fraction of executor storage memory that can be reserved. The rest is left for cached inputs and shuffles.
_RESERVABLE_FRACTION = 0.7

_reservation_condition = threading.Condition()
_reservations: list[int] = []


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``action`` over ``items`` on threads that inherit the caller's job group, scheduler pool and context.

    Results are returned in input order.
    """
    max_workers = int(spark.conf.get(CONCURRENCY_CONFIG_KEY, str(DEFAULT_CONCURRENCY)))
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap the action once per item: threads must not share a copy of Spark's local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run all ``actions`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def storage_memory(spark: SparkSession) -> int:
    """Return the total storage memory across all executors, in bytes."""
    status = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    sizes = [status.apply(index)._1() for index in range(status.size())]
    # Assume identically sized executors. The driver is also listed, but only caches data in local mode.
    return statistics.median_low(sizes) * max(len(sizes) - 1, 1)


@contextmanager
def reserving_memory(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Block until ``n_bytes`` of executor storage memory can be reserved, and release it on exit.

    This prevents concurrent actions that each cache a large table from evicting each other's data to disk. A
    reservation that exceeds the capacity runs exclusively. Reservations must not be nested.
    """
    capacity = _RESERVABLE_FRACTION * storage_memory(spark)
    with _reservation_condition:
        _reservation_condition.wait_for(
            lambda: not _reservations or sum(_reservations) + n_bytes <= capacity
        )
        _reservations.append(n_bytes)
    try:
        yield
    finally:
        with _reservation_condition:
            _reservations.remove(n_bytes)
            _reservation_condition.notify_all()

"""Utilities for partitioning training data for iterative fits and running fits concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_FITS = 8
MIN_PARTITIONS = 2
MAX_PARTITION_ROWS = 1_000_000

Item, Result = TypeVar("Item"), TypeVar("Result")


def partition_for_training(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Repartition and sort by the unique key, so that a seeded fit is reproducible regardless of storage layout.

    Every iteration incurs per-task overhead, so the partition count grows with the square root of ``rows`` until
    partitions reach their maximum size. There are always multiple partitions, so a fit works the same way on any table.
    """
    return df.repartition(_estimate_partition_count(rows), key).sortWithinPartitions(
        key
    )


def choose_histogram_partition_count(rows: int, cores: int) -> int:
    """Choose the partition count for a fit whose result does not depend on partitioning.

    Each partition sends a full histogram in every pass, so use one per core unless that would make them too large.
    """
    task_waves = math.ceil(rows / (cores * MAX_PARTITION_ROWS))
    return max(MIN_PARTITIONS, min(_estimate_partition_count(rows), task_waves * cores))


def _estimate_partition_count(rows: int) -> int:
    return max(
        MIN_PARTITIONS,
        math.ceil(math.sqrt(rows) / 50),
        math.ceil(rows / MAX_PARTITION_ROWS),
    )


def run_concurrently(
    spark: SparkSession,
    fit: Callable[[Item], Result],
    items: Iterable[Item],
    cost: Callable[[Item], float] = lambda item: 0,
) -> list[Result]:
    """Apply ``fit`` to each item in a thread pool and return the results in input order.

    The most expensive items are submitted first to keep the cluster busy.
    """
    queue = sorted(enumerate(items), key=lambda entry: -cost(entry[1]))
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = {
            index: pool.submit(inheritable_thread_target(spark)(fit), item)
            for index, item in queue
        }
        try:
            return [futures[index].result() for index in range(len(queue))]
        finally:
            pool.shutdown(cancel_futures=True)

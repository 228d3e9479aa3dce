"""Cluster utilization helpers: repartition small inputs and run independent jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Boosted model fits mostly wait on small Spark jobs, so a queued fit adds its full duration.
_CONCURRENT_JOBS = 16

_PARALLEL_JOBS_PROPERTY = "fareloom.equalJobs"
_RESERVED_CORES_PROPERTY = "fareloom.reservedCores"


def ensure_min_partitions(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work.

    `df` must be a plain scan, or be derived from `scan` without a shuffle. An input that already
    has enough partitions, as any large one does, is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(num_cores) if num_partitions < num_cores else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def share_cores(spark: SparkSession, num_jobs: int) -> AbstractContextManager:
    """Make `cores_per_job` in this thread divide the cores among `num_jobs` concurrent jobs."""
    return _scoped_local_property(spark, _PARALLEL_JOBS_PROPERTY, num_jobs)


def cores_per_job(spark: SparkSession) -> int:
    """Return this thread's share of the cores. Tasks beyond this number would only queue."""
    sc = spark.sparkContext
    return math.ceil(
        sc.defaultParallelism / int(sc.getLocalProperty(_PARALLEL_JOBS_PROPERTY) or 1)
    )


def reserve_cores(spark: SparkSession, num_cores: int) -> AbstractContextManager:
    """Hint that this thread's long tasks should leave `num_cores` for other threads' short jobs."""
    return _scoped_local_property(spark, _RESERVED_CORES_PROPERTY, num_cores)


def unreserved_cores(spark: SparkSession) -> int | None:
    """Return this thread's concurrency limit for long tasks, or None if no cores are reserved."""
    reserved = int(spark.sparkContext.getLocalProperty(_RESERVED_CORES_PROPERTY) or 0)
    return max(1, cores_per_job(spark) - reserved) if reserved else None


@contextmanager
def _scoped_local_property(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(key)
    sc.setLocalProperty(key, str(value))
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous_value)

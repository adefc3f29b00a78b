"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def map_jobs(
    spark: SparkSession,
    job: Callable[[Argument], Result],
    arguments: Iterable[Argument],
    max_workers: int = 8,
) -> list[Result]:
    """Run `job` for each argument on up to `max_workers` threads and return results in input order.

    Jobs inherit the caller's job group and scheduler pool. The first failure in input order is
    re-raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Each job needs its own wrapper, or the threads would share one set of job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]

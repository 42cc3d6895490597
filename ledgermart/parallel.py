"""Submit independent Spark jobs concurrently, so that small jobs can use idle cores."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in order.

    The jobs inherit the caller's job group and scratch scope. If one fails, pending jobs are
    cancelled and the error is raised once the running jobs have finished.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, items: Mapping[str, Item], job: Callable[[str, Item], Result]
) -> dict[str, Result]:
    """Run `job(name, item)` concurrently for every entry, preserving keys and order."""
    results = run_concurrently(
        spark, *(partial(job, name, item) for name, item in items.items())
    )
    return dict(zip(items, results))

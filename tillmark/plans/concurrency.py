"""Submit independent Spark jobs concurrently so that jobs on small tables don't queue up."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_WORKERS = 6


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Sequence[str]
) -> dict[str, Result]:
    """Run ``job`` for each name, wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        # Wrapping once per job gives each its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), name) for name in names
        ]
    return {name: future.result() for name, future in zip(names, futures)}

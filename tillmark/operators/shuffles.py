"""Shuffles whose partition count scales with input size.

Spark never splits an aggregation beyond the session's partition count, and it coalesces partitions
by compressed size. Narrow rows with high-cardinality keys take tens of times that size in a hash
table, so by default, memory per task grows with the input.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tillmark.operators.joins import sampled_hot_key_condition

TASK_BYTES_SETTING = "spark.tillmark.inputBytesPerTask"
# About a million orders or order lines in Parquet.
_DEFAULT_TASK_BYTES = 8 * 2**20


def _input_bytes(rows: DataFrame) -> int:
    """Estimate the source tables' total size from plan statistics, skipping unknown sizes."""
    if rows.isStreaming:
        return 0
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size != unknown_size)


def task_count(*inputs: DataFrame) -> int | None:
    """Return the tasks needed, rounded up to a multiple of the cores, or None if one is enough."""
    spark = inputs[0].sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    required_tasks = sum(map(_input_bytes, inputs)) / task_bytes
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(required_tasks / cores) * cores if required_tasks > 1 else None


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions; do nothing if ``tasks`` is None."""
    return rows if tasks is None else rows.repartition(tasks, *keys)


def merge_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    merges: Mapping[str, Callable[[str], Column]],
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate high-cardinality data to one row per key, including null keys.

    ``merges`` maps each column to an aggregate that can be reapplied to partial results, such as
    sum or max. Hot keys are pre-aggregated map-side to avoid skew. They are estimated from a
    sample, which affects only where rows are aggregated, never the result.
    ``tasks`` defaults to a count based on the input size.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in merges.items()]
    rows = rows.select(*keys, *merges)
    tasks = tasks or task_count(rows)
    is_hot = None if tasks is None else sampled_hot_key_condition(rows, keys)
    if is_hot is not None:
        rows = rows.where(~is_hot).unionByName(
            rows.where(is_hot).groupBy(*keys).agg(*aggregates)
        )
    return spread(rows, tasks, *keys).groupBy(*keys).agg(*aggregates)

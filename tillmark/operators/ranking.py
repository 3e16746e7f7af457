"""Exact distributed row numbering that avoids shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.operators.joins import null_safe_join
from tillmark.sources.scratch import checkpoint


def with_position(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Equivalent to ``row_number`` over a window, but scales to groups of any size: rows are range
    partitioned, numbered within each partition, and offset by the group's row count in earlier
    partitions. ``order_by`` should be unique within a group, which also lets a heavily skewed
    value span several partitions.
    """
    # Range boundaries are sampled, so checkpoint the sort: both reads need the same partitions.
    sorted_df = checkpoint(
        df.orderBy(*group_by, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # This window processes only one row per group and range partition.
    group_window = Window.partitionBy(*group_by)
    running_count = F.sum("_rows").over(group_window.orderBy("_slice"))
    offsets = checkpoint(
        sorted_df.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *group_by,
            "_slice",
            (running_count - F.col("_last")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return null_safe_join(sorted_df, offsets, [*group_by, "_slice"]).select(
        *df.columns,
        (F.col("_serial") + F.col("_offset")).alias("position"),
        "group_size",
    )

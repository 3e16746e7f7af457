"""Order aggregates per customer, or per customer and day.

Most analyses start here. Spark partially aggregates these map-side, so a hot key such as a walk-in
account with a third of all orders reaches downstream joins and windows as only a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.numbers import cents_sum, money_sum


def customer_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate first and last order dates, count, spend and any ``extra_aggs`` per customer.

    ``priced_orders`` counts orders with a non-null total. Orders without a customer are
    grouped into one row with a null id.
    """
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count("*").alias("total_orders"),
        money_sum("total_amount").alias("total_spend"),
        F.count("total_amount").alias("priced_orders"),
        *extra_aggs,
    )


def daily_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``orders``, ``cents`` and any ``extra_aggs`` per customer and ``day``."""
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            cents_sum("total_amount").alias("cents"),
            *extra_aggs,
        )
    )


def totals_from_day(
    start_events: DataFrame,
    daily: DataFrame,
    measures: Sequence[str],
    days: int | None = None,
    split_by: Sequence[str] = (),
    own_day: Column | None = None,
) -> DataFrame:
    """For each row of ``start_events``, sum the customer's daily measures from its ``day`` onward.

    If ``days`` is set, the window ends that many days later, inclusive. Where ``own_day`` is
    false, the start day is excluded. Sums are null when no daily rows match, as for a null
    customer or day. ``split_by`` lists additional window partition columns, which must exist
    in both DataFrames.

    This replaces a range join with a union and a window sum, so pairs of start events and days
    are never materialized.
    """
    keys = ["customer_id", *split_by]
    timeline = start_events.withColumn("_is_start", F.lit(True)).unionByName(
        daily.select(*keys, "day", *measures).dropna(subset=["customer_id", "day"]),
        allowMissingColumns=True,
    )
    # Sorting by descending date turns the open-ended sum into a running total.
    desc_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_first("_day_number"))
    frame_start = Window.unboundedPreceding if days is None else -days

    def sum_over_window(measure: str) -> Column:
        inclusive = F.sum(measure).over(
            desc_window.rangeBetween(frame_start, Window.currentRow)
        )
        if own_day is None:
            return inclusive
        exclusive = F.sum(measure).over(desc_window.rangeBetween(frame_start, -1))
        return F.when(own_day, inclusive).otherwise(exclusive)

    return (
        timeline.withColumn("_day_number", F.unix_date("day"))
        .withColumns({measure: sum_over_window(measure) for measure in measures})
        .where("_is_start")
        .drop("_is_start", "_day_number")
    )

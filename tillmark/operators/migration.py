"""Month-end snapshots of marketing segments and the transitions between them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.operators.rfm import quintile_boundaries, rfm_segments
from tillmark.sources.scratch import checkpoint

NOT_YET_BUYER = "Not Yet Buyer"


def _monthly_snapshots(orders: DataFrame) -> DataFrame:
    """Return each buyer's cumulative ``orders`` and ``last_day`` as of every month with any orders."""
    monthly_totals = checkpoint(
        orders.dropna(subset=["order_date"])
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.unix_date(F.max("order_date")).alias("last_day"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")

    def is_valid_at(snapshot_month: Column) -> Column:
        return (snapshot_month >= F.col("month")) & (
            F.isnull("until") | (snapshot_month < F.col("until"))
        )

    return (
        monthly_totals.dropna(subset=["customer_id"])
        .withColumn("orders", F.sum("orders").over(customer_window))
        .withColumn("until", F.lead("month").over(customer_window))
        .withColumn("months", monthly_totals.select(F.collect_set("month")).scalar())
        .withColumn("snapshot_month", F.explode(F.filter("months", is_valid_at)))
        .select("snapshot_month", "customer_id", "orders", "last_day")
    )


def segment_history(orders: DataFrame) -> DataFrame:
    """Return each buyer's ``segment`` per ``snapshot_month``, based on orders up to month end.

    Scores are recomputed each month over all buyers to date, as in ``rfm_scores``. A distributed
    sort finds the eight quintile boundaries of every month. Spend is omitted because segments don't
    depend on it, and the recency reference date because it is the same for all buyers.
    """
    snapshots = checkpoint(_monthly_snapshots(orders))
    measures = {"r": -F.col("last_day").cast("bigint"), "f": F.col("orders")}
    boundaries = (
        quintile_boundaries(snapshots, measures, within=["snapshot_month"])
        .groupBy("snapshot_month")
        .agg(F.collect_list(F.struct("measure", "value", "customer_id")).alias("ends"))
    )

    def count_exceeded_boundaries(measure: str) -> Column:
        def exceeds_boundary(boundary: Column) -> Column:
            is_above = measures[measure] > boundary.value
            if measure == "f":
                is_tied = measures[measure] == boundary.value
                is_above |= is_tied & (F.col("customer_id") > boundary.customer_id)
            return (boundary.measure == measure) & is_above

        return F.size(F.filter("ends", exceeds_boundary))

    # The boundaries are safe to broadcast because there is only one small row per month.
    scores = snapshots.join(F.broadcast(boundaries), "snapshot_month").withColumns(
        {
            "r_score": 5 - count_exceeded_boundaries("r"),
            "f_score": 1 + count_exceeded_boundaries("f"),
        }
    )
    return rfm_segments(scores).select("snapshot_month", "customer_id", "segment")


def segment_migration(history: DataFrame) -> DataFrame:
    """Count the customers per segment transition for each month of a ``segment_history``."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_month")
    return (
        history.withColumn(
            "from_segment",
            F.lag("segment", default=NOT_YET_BUYER).over(customer_window),
        )
        .groupBy("snapshot_month", "from_segment", F.col("segment").alias("to_segment"))
        .agg(F.count("*").alias("customers"))
    )

"""Approximate distinct buyer counts from sketches that merge without rescanning orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import month_start


def buyer_sketches(orders: DataFrame, precision: int = 13) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per store and month.

    A sketch has at most ``2 ** precision`` registers; the default gives about 1.2% relative error.
    """
    return (
        orders.dropna(subset=["customer_id", "store_location_id", "order_date"])
        .groupBy("store_location_id", month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", precision).alias("buyers"),
        )
    )


def approx_active_buyers(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers by store and month, by each alone, and overall.

    A null store or month marks a total, in which each buyer counts once.
    """
    return sketches.cube("store_location_id", "order_month").agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )

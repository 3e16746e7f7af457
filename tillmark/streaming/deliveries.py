"""Maintain the order fact table by merging deliveries of late and re-sent orders and lines.

The backing table tracks every order id received, with its copy count and line count. A duplicated
id is therefore permanently excluded from the fact table, and lines can arrive before their
order. A merge writes only the ids in its delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.numbers import null_to_zero
from tillmark.operators import staging
from tillmark.operators.cleaning import drop_orphan_items
from tillmark.operators.marts import basket_sizes
from tillmark.sources import files
from tillmark.streaming.tables import BatchTable

_COUNT_COLUMNS = ("total_items_in_basket", "copies")


def order_fact_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table that backs ``read_order_fact``."""
    schema = f"{staging.ORDER_SCHEMA}, total_items_in_basket bigint, copies bigint"
    path = files.join_path(output, "order_fact")
    return BatchTable(spark, path, schema, sort_by="order_id", key=["order_id"])


def _merge_order_state(
    orders: DataFrame, lines: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the updated state of each order id in a delivery."""
    # Detail columns only matter while an order has a single copy, whether existing or incoming.
    detail_columns = [column for column in orders.columns if column != "order_id"]
    incoming = (
        orders.withColumn("copies", F.lit(1))
        .unionByName(basket_sizes(lines), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *(F.max(column).alias(column) for column in detail_columns),
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
        )
    )
    existing = F.col("before")
    return incoming.join(
        existing_df.select(
            "order_id", F.struct(*detail_columns, *_COUNT_COLUMNS).alias("before")
        ),
        "order_id",
        "left",
    ).select(
        "order_id",
        *(
            F.coalesce(existing[column], column).alias(column)
            for column in detail_columns
        ),
        *(
            F.nullifzero(null_to_zero(existing[column]) + null_to_zero(column)).alias(
                column
            )
            for column in _COUNT_COLUMNS
        ),
    )


def merge_order_delivery(
    output: str,
    delivery_id: str,
    raw_orders: DataFrame,
    raw_lines: DataFrame,
    raw_menu: DataFrame,
) -> bool:
    """Merge one delivery atomically. Return False if it was already merged."""
    table = order_fact_table(raw_orders.sparkSession, output)
    if table.has(delivery_id):
        return False
    orders = staging.stg_orders(raw_orders).dropna(subset=["order_id"])
    lines = drop_orphan_items(
        staging.stg_order_items(raw_lines), staging.stg_menu_items(raw_menu)
    )
    existing_df = table.read_near(
        orders.select("order_id").union(lines.select("order_id"))
    )
    table.commit(_merge_order_state(orders, lines, existing_df), delivery_id)
    return True


def read_order_fact(spark: SparkSession, output: str) -> DataFrame:
    """Return the order fact table for all merged deliveries, equivalent to a full rebuild."""
    return (
        order_fact_table(spark, output)
        .read()
        .where(F.col("copies") == 1)
        .drop("copies")
    )

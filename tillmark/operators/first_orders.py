"""Retention, loyalty and spend metrics based on each customer's first order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import money_per_count, safe_divide, weighted_mean
from tillmark.operators.baskets import with_basket_value
from tillmark.operators.joins import split_join
from tillmark.operators.totals import customer_totals, daily_totals
from tillmark.vocabulary import LOYAL

MIN_FIRST_ORDER_CUSTOMERS = 5


def first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's earliest dated order, breaking ties by lowest id.

    ``future_orders`` counts the customer's orders on strictly later dates.
    """
    return (
        daily_totals(orders, F.min("order_id").alias("order_id"))
        .groupBy("customer_id")
        .agg(
            F.min_by("order_id", "day").alias("order_id"),
            F.min("day").alias("first_order"),
            (F.sum("orders") - F.min_by("orders", "day")).alias("future_orders"),
        )
    )


def _with_item_names(item_metrics: DataFrame, menu: DataFrame) -> DataFrame:
    return menu.select("menu_item_id", "item_name", "category").join(
        item_metrics, "menu_item_id"
    )


def first_item_retention(
    orders: DataFrame,
    lines: DataFrame,
    menu: DataFrame,
    min_customers: int = MIN_FIRST_ORDER_CUSTOMERS,
) -> DataFrame:
    """Return the mean number of later orders per item on at least ``min_customers`` first orders.

    The mean is over the item's first-order lines and excludes customers with no later orders.
    """
    item_metrics = (
        split_join(lines, first_orders(orders), "order_id")
        .groupBy("menu_item_id")
        .agg(
            F.count_distinct("customer_id").alias("customers_who_started_with_item"),
            F.avg(F.nullifzero("future_orders")).alias("avg_future_orders_after_item"),
        )
        .where(F.col("customers_who_started_with_item") >= min_customers)
    )
    return _with_item_names(item_metrics, menu).orderBy(
        F.desc("avg_future_orders_after_item"), "menu_item_id"
    )


def first_item_loyalty(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    menu: DataFrame,
    segment: int = LOYAL,
    days: int = 60,
    min_customers: int = MIN_FIRST_ORDER_CUSTOMERS,
) -> DataFrame:
    """Return the loyalty rate for each item on at least ``min_customers`` first orders.

    A loyal customer is currently in ``segment`` and first ordered at most ``days`` after joining.
    The rate divides loyal customers' first-order lines by distinct customers, so it can exceed 1.
    """
    is_loyal = (F.col("segment_id") == segment) & (
        F.datediff("first_order", "join_date") <= days
    )
    accounts = customers.select("customer_id", "segment_id", "join_date")
    item_metrics = (
        split_join(
            lines,
            first_orders(orders).join(accounts, "customer_id", "left"),
            "order_id",
        )
        .groupBy("menu_item_id")
        .agg(
            F.count_distinct("customer_id").alias("total_starters"),
            F.count_if(is_loyal).alias("starters_who_became_loyal"),
        )
        .where(F.col("total_starters") >= min_customers)
        .withColumn(
            "loyal_rate_among_starters",
            safe_divide("starters_who_became_loyal", "total_starters"),
        )
    )
    return _with_item_names(item_metrics, menu).orderBy(
        F.desc("loyal_rate_among_starters"), "menu_item_id"
    )


def first_category_value(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return mean basket value, orders and spend by category on each customer's lowest-id order.

    Each line of that order is weighted by the customer's basket count. Baskets are pre-aggregated
    to per-customer sums and counts to avoid a many-to-many join.
    """
    totals = customer_totals(
        with_basket_value(orders, lines),
        F.min("order_id").alias("order_id"),
        F.count("basket_lines").alias("baskets"),
        F.count("basket_cents").alias("valued_baskets"),
        F.sum("basket_cents").alias("basket_cents"),
    )
    matched_totals = totals.join(customers.select("customer_id"), "customer_id")
    return (
        split_join(lines, matched_totals, "order_id")
        .join(menu, "menu_item_id")
        .groupBy(F.col("category").alias("dominant_category"))
        .agg(
            money_per_count(F.sum("basket_cents"), F.sum("valued_baskets")).alias(
                "avg_basket_value"
            ),
            weighted_mean("total_orders", "baskets").alias("avg_future_orders"),
            weighted_mean("total_spend", "baskets").alias("avg_future_spend"),
        )
        .orderBy(F.desc("avg_future_spend"), "dominant_category")
    )

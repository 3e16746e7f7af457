"""Market basket analysis: item co-occurrence, frequent itemsets and basket value.

A basket is an order's set of distinct items, so its size is bounded by the menu regardless of the
number of order lines. Identical baskets are aggregated into one weighted row before exploding, and
item combinations are aggregated map-side, so only the counts are shuffled.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import (
    cents_sum,
    money_per_count,
    null_to_zero,
    safe_divide,
    weighted_mean,
)
from tillmark.functions.text import segment_name
from tillmark.operators.behaviour import segment_orders
from tillmark.operators.totals import customer_totals
from tillmark.sources.scratch import checkpoint
from tillmark.vocabulary import SEGMENT_NAMES

_PAIR_COLUMNS = ("item_a_id", "item_b_id", "item_a", "item_b", "cooccurring_orders")


def with_basket_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``basket_lines`` (line count) and ``basket_cents``, null for orders without lines."""
    basket_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("basket_lines"),
        cents_sum("line_total").alias("basket_cents"),
    )
    return orders.join(basket_totals, "order_id", "left")


def promo_basket_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare average basket value and customer lifetime metrics for promo and non-promo orders.

    Each customer's lifetime spend and order count are weighted by their basket count in the group.
    """
    group_conditions = {
        "Promo": F.col("promo_id").isNotNull(),
        "NoPromo": F.col("promo_id").isNull(),
    }
    group_aggs = [
        F.struct(
            F.count(F.when(in_group, F.col("basket_lines"))).alias("baskets"),
            F.count(F.when(in_group, F.col("basket_cents"))).alias("valued"),
            F.sum(F.when(in_group, F.col("basket_cents"))).alias("cents"),
        ).alias(group)
        for group, in_group in group_conditions.items()
    ]
    customer_orders = orders.where(F.col("customer_id").isNotNull())
    return (
        customer_totals(with_basket_value(customer_orders, lines), *group_aggs)
        .unpivot(
            ["total_spend", "total_orders"],
            list(group_conditions),
            "promo_group",
            "own",
        )
        .where(F.col("own.baskets") > 0)
        .groupBy("promo_group")
        .agg(
            money_per_count(F.sum("own.cents"), F.sum("own.valued")).alias(
                "avg_basket_value"
            ),
            weighted_mean("total_spend", "own.baskets").alias(
                "avg_total_spend_per_customer"
            ),
            weighted_mean("total_orders", "own.baskets").alias(
                "avg_orders_per_customer"
            ),
        )
    )


def _distinct_baskets(
    orders: DataFrame, lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct sorted set of ``items`` with its frequency in ``baskets``."""
    order_items = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_set("menu_item_id")).alias("items")
    )
    baskets = orders.join(order_items, "order_id")
    return baskets.groupBy(*by, "items").agg(F.count("*").alias("baskets"))


def _explode_next_item(baskets: DataFrame, column: str) -> DataFrame:
    """Explode ``items`` into ``column``, keeping only the subsequent items in each row's array."""
    return (
        baskets.select("*", F.posexplode("items").alias("_index", column))
        .withColumn("items", F.slice("items", F.col("_index") + 2, F.size("items")))
        .drop("_index")
    )


def _item_pairs(baskets: DataFrame, menu: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair per segment, and join the item names."""
    pair_counts = (
        baskets.transform(_explode_next_item, "item_a_id")
        .transform(_explode_next_item, "item_b_id")
        .groupBy("segment_id", "item_a_id", "item_b_id")
        .agg(F.sum("baskets").alias("cooccurring_orders"))
    )
    item_names = menu.select("menu_item_id", "item_name")
    return pair_counts.join(item_names.toDF("item_a_id", "item_a"), "item_a_id").join(
        item_names.toDF("item_b_id", "item_b"), "item_b_id"
    )


def basket_cooccurrence(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Count the orders containing each pair of menu items, per segment."""
    segmented_orders = segment_orders(customers, orders, tuple(SEGMENT_NAMES))
    return (
        _item_pairs(_distinct_baskets(segmented_orders, lines, by=["segment_id"]), menu)
        .select("segment_id", segment_name().alias("segment_name"), *_PAIR_COLUMNS)
        .orderBy("segment_id", F.desc("cooccurring_orders"), "item_a_id", "item_b_id")
    )


def basket_affinity(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Compute support, confidence and lift for each pair in ``basket_cooccurrence``.

    Lift is the ratio of observed co-occurrence to that expected under independence, so an item
    does not rank high on popularity alone.
    """
    segmented_orders = segment_orders(customers, orders, tuple(SEGMENT_NAMES))
    baskets = checkpoint(_distinct_baskets(segmented_orders, lines, by=["segment_id"]))
    segment_totals = baskets.groupBy("segment_id").agg(
        F.sum("baskets").alias("segment_baskets")
    )
    item_counts = (
        _explode_next_item(baskets, "item")
        .groupBy("segment_id", "item")
        .agg(F.sum("baskets"))
    )
    item_a_keys = ["segment_id", "item_a_id"]
    item_b_keys = ["segment_id", "item_b_id"]
    confidence = safe_divide("cooccurring_orders", "item_a_baskets")
    return (
        _item_pairs(baskets, menu)
        .join(segment_totals, "segment_id")
        .join(item_counts.toDF(*item_a_keys, "item_a_baskets"), item_a_keys)
        .join(item_counts.toDF(*item_b_keys, "item_b_baskets"), item_b_keys)
        .select(
            "segment_id",
            *_PAIR_COLUMNS,
            "segment_baskets",
            "item_a_baskets",
            "item_b_baskets",
            safe_divide("cooccurring_orders", "segment_baskets").alias("support"),
            confidence.alias("confidence_a_to_b"),
            safe_divide("cooccurring_orders", "item_b_baskets").alias(
                "confidence_b_to_a"
            ),
            (confidence * safe_divide("segment_baskets", "item_b_baskets")).alias(
                "lift"
            ),
        )
    )


def frequent_item_sets(
    orders: DataFrame,
    lines: DataFrame,
    min_baskets: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Find itemsets of two or more items that meet both ``min_baskets`` and ``min_support``.

    Uses Apriori (Agrawal and Srikant 1994): each pass over the checkpointed baskets extends only
    the frequent itemsets by one item, until none can be extended. Unlike FP-growth, this never
    shuffles all baskets containing a popular item to a single task.
    """
    candidates = checkpoint(_distinct_baskets(orders, lines))
    (total_baskets,) = candidates.select(null_to_zero(F.sum("baskets"))).first()
    min_count = max(min_baskets, math.ceil(total_baskets * Fraction(str(min_support))))

    item_columns: list[str] = []
    itemsets_by_size: list[DataFrame] = []
    while True:
        item_columns.append(f"item_{len(item_columns) + 1}")
        candidates = _explode_next_item(candidates, item_columns[-1])
        frequent = checkpoint(
            candidates.groupBy(*item_columns)
            .agg(F.sum("baskets").alias("baskets"))
            .where(F.col("baskets") >= min_count)
        )
        item_ids = F.concat_ws(
            ",", *(F.col(column).cast("string") for column in item_columns)
        )
        itemsets_by_size.append(
            frequent.select(
                item_ids.alias("item_ids"),
                F.lit(len(item_columns)).alias("set_size"),
                "baskets",
            )
        )
        # A frequent (k+1)-itemset requires at least k+1 frequent k-itemsets.
        if frequent.count() <= len(item_columns):
            break
        candidates = candidates.join(frequent, item_columns, "left_semi")

    return (
        reduce(DataFrame.unionByName, itemsets_by_size)
        .where(F.col("set_size") >= 2)
        .withColumn("support", safe_divide("baskets", F.lit(total_baskets)))
    )

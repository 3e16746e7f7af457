"""Purchase behaviour and market basket queries."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import baskets, behaviour, first_orders, menu
from tillmark.plans.warehouse import open_warehouse


def segment_order_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return order frequency and order value for loyal and at-risk customers."""
    marts = open_warehouse(spark, source)
    return behaviour.segment_order_profile(marts.stg_customers, marts.clean_orders)


def segment_category_mix(spark: SparkSession, source: str) -> DataFrame:
    """Break down loyal and at-risk customers' spend by menu category."""
    marts = open_warehouse(spark, source)
    return behaviour.segment_category_mix(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )


def segment_daypart_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count loyal and at-risk customers' orders by weekday and hour."""
    marts = open_warehouse(spark, source)
    return behaviour.segment_daypart_counts(marts.stg_customers, marts.clean_orders)


def churn_recency(spark: SparkSession, source: str) -> DataFrame:
    """Return each buyer's orders, spend and days since last order, longest inactive first."""
    marts = open_warehouse(spark, source)
    return behaviour.churn_recency(marts.stg_customers, marts.clean_orders)


def early_visit_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Bucket customers by visit count in their first 30 days after signup."""
    marts = open_warehouse(spark, source)
    return behaviour.early_visit_buckets(marts.stg_customers, marts.clean_orders)


def hour_loyalty_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of loyal customers by the earliest hour of day at which they order."""
    marts = open_warehouse(spark, source)
    return behaviour.hour_loyalty_rate(marts.stg_customers, marts.clean_orders)


def weather_daypart_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count loyal customers' orders by weather and hour."""
    marts = open_warehouse(spark, source)
    return behaviour.weather_daypart_counts(
        marts.stg_customers, marts.clean_orders, marts.fct_daily_weather
    )


def weather_category_share(spark: SparkSession, source: str) -> DataFrame:
    """Return each menu category's revenue share by weather condition."""
    marts = open_warehouse(spark, source)
    return behaviour.weather_category_share(
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
        marts.fct_daily_weather,
    )


def first_item_retention(spark: SparkSession, source: str) -> DataFrame:
    """Measure repeat ordering by the items in a customer's first order."""
    marts = open_warehouse(spark, source)
    return first_orders.first_item_retention(
        marts.clean_orders, marts.fct_order_items, marts.dim_menu_items
    )


def first_item_loyalty(spark: SparkSession, source: str) -> DataFrame:
    """Measure loyalty by the items in a customer's first order."""
    marts = open_warehouse(spark, source)
    return first_orders.first_item_loyalty(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )


def first_category_value(spark: SparkSession, source: str) -> DataFrame:
    """Return basket value and lifetime spend by the categories in a customer's first order."""
    marts = open_warehouse(spark, source)
    return first_orders.first_category_value(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )


def basket_cooccurrence(spark: SparkSession, source: str) -> DataFrame:
    """Count how often two menu items are bought together, by customer segment."""
    marts = open_warehouse(spark, source)
    return baskets.basket_cooccurrence(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )


def basket_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Compute support, confidence and lift for each pair of menu items, by customer segment."""
    marts = open_warehouse(spark, source)
    return baskets.basket_affinity(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )


def frequent_item_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find itemsets that appear in at least five baskets and have at least 0.1% support."""
    marts = open_warehouse(spark, source)
    return baskets.frequent_item_sets(marts.clean_orders, marts.fct_order_items)


def promo_basket_value(spark: SparkSession, source: str) -> DataFrame:
    """Compare basket value and customer spend for discounted and non-discounted orders."""
    marts = open_warehouse(spark, source)
    return baskets.promo_basket_value(marts.clean_orders, marts.fct_order_items)


def menu_item_margins(spark: SparkSession, source: str) -> DataFrame:
    """Return each menu item's units sold, revenue, cost of goods and gross margin."""
    marts = open_warehouse(spark, source)
    return menu.menu_item_margins(
        marts.clean_orders, marts.fct_order_items, marts.stg_menu_items
    )


def inventory_stock_cover(spark: SparkSession, source: str) -> DataFrame:
    """Compute days of cover for each stock count from the store's sales in the prior 28 days."""
    marts = open_warehouse(spark, source)
    return menu.inventory_stock_cover(
        marts.stg_inventory, marts.clean_orders, marts.fct_order_items
    )

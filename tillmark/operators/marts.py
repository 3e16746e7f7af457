"""Fact and dimension tables of the star schema.

Impressions and experiment assignments are separate fact tables to avoid join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.totals import customer_totals
from tillmark.vocabulary import SEASONAL_ITEMS


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Count the lines (not units) for each order id."""
    return lines.groupBy("order_id").agg(F.count("*").alias("total_items_in_basket"))


def fct_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order with its basket size, which is null for an order without lines."""
    return orders.join(basket_sizes(lines), "order_id", "left")


def fct_order_items(lines: DataFrame) -> DataFrame:
    """Return one row per order line."""
    return lines.select(
        "order_item_id",
        "order_id",
        "menu_item_id",
        "quantity",
        "price_each",
        "line_total",
    )


def fct_campaign_exposures(exposures: DataFrame) -> DataFrame:
    """Return one row per impression."""
    return exposures.select(
        "exposure_id", "customer_id", "campaign_id", "channel", "exposure_date"
    )


def fct_experiment_assignments(assignments: DataFrame) -> DataFrame:
    """Return one row per assignment of a customer to a campaign variant."""
    return assignments.select(
        "customer_id", "campaign_id", "variant", "assignment_time"
    )


def fct_daily_weather(factors: DataFrame) -> DataFrame:
    """Return one row per weather report for a store and day."""
    return factors.select(
        "fact_date", "location_id", "weather", "high_temp", "low_temp", "local_event"
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the customer dimension with lifetime order dates, count and spend (null if no orders)."""
    return customers.join(
        customer_totals(orders).drop("priced_orders"), "customer_id", "left"
    )


def dim_menu_items(
    menu: DataFrame, seasonal_names: Sequence[str] = SEASONAL_ITEMS
) -> DataFrame:
    """Build the menu item dimension, flagging exact matches in ``seasonal_names`` as seasonal."""
    is_seasonal = F.coalesce(
        F.col("item_name").isin(list(seasonal_names)), F.lit(False)
    )
    return menu.select(
        "menu_item_id", "item_name", "category", is_seasonal.alias("is_seasonal")
    )


def dim_campaigns(campaigns: DataFrame) -> DataFrame:
    """Build the campaign dimension with each campaign's date range and promoted item."""
    return campaigns.select(
        "campaign_id",
        "campaign_name",
        "target_segment",
        "channel",
        "discount_rate",
        "start_date",
        "end_date",
        "menu_item_id",
    )


def dim_promotions(promotions: DataFrame) -> DataFrame:
    """Build the promotion dimension with each promotion's discount rate and date range."""
    return promotions.select(
        "promo_id", "promotion_description", "discount_rate", "start_date", "end_date"
    )


def dim_locations(locations: DataFrame) -> DataFrame:
    """Build the store location dimension."""
    return locations.select("location_id", "city", "manager_name", "address")

"""Staging tables, cleaned tables and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import cleaning
from tillmark.plans.warehouse import open_warehouse


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with normalized dates and payment type casing, and no negative totals."""
    return open_warehouse(spark, source).stg_orders


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return all order lines with standardized column names."""
    return open_warehouse(spark, source).stg_order_items


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return loyalty accounts with standardized column names."""
    return open_warehouse(spark, source).stg_customers


def stg_menu_items(spark: SparkSession, source: str) -> DataFrame:
    """Return menu items and their price, cost and availability with standardized column names."""
    return open_warehouse(spark, source).stg_menu_items


def stg_store_locations(spark: SparkSession, source: str) -> DataFrame:
    """Return stores with standardized column names."""
    return open_warehouse(spark, source).stg_store_locations


def stg_order_promotions(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's promotions from the bridge table, falling back to the orders table."""
    return open_warehouse(spark, source).stg_order_promotions


def stg_offer_exposures(spark: SparkSession, source: str) -> DataFrame:
    """Return impressions with standardized column names and lowercase channels."""
    return open_warehouse(spark, source).stg_offer_exposures


def stg_experiment_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Return experiment variant assignments with standardized column names."""
    return open_warehouse(spark, source).stg_experiment_assignments


def stg_external_factors(spark: SparkSession, source: str) -> DataFrame:
    """Return weather reports with standardized column names."""
    return open_warehouse(spark, source).stg_external_factors


def stg_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return payment events with standardized column names."""
    return open_warehouse(spark, source).stg_payments


def stg_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return inventory snapshots with standardized column names."""
    return open_warehouse(spark, source).stg_inventory


def drop_duplicated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Drop all staged orders with a duplicated ID (the warehouse's deduplication rule)."""
    return open_warehouse(spark, source).clean_orders


def dedupe_keep_earliest(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate staged orders, keeping the earliest record for each ID."""
    return cleaning.dedupe_keep_earliest(open_warehouse(spark, source).stg_orders)


def drop_double_submits(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned orders, excluding resubmissions made within five seconds with a new ID."""
    return cleaning.drop_double_submits(open_warehouse(spark, source).clean_orders)


def drop_orphan_items(spark: SparkSession, source: str) -> DataFrame:
    """Return staged order lines that reference an existing menu item."""
    return open_warehouse(spark, source).clean_order_items


def clean_customer_emails(spark: SparkSession, source: str) -> DataFrame:
    """Trim customer emails and set blank ones to null."""
    return open_warehouse(spark, source).clean_customers


def clean_offer_exposures(spark: SparkSession, source: str) -> DataFrame:
    """Return impressions with normalized channel casing. No rows are dropped."""
    return open_warehouse(spark, source).clean_exposures


def dedupe_rule_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare how each deduplication rule affects order count, buyers and revenue."""
    return cleaning.dedupe_rule_impact(open_warehouse(spark, source).stg_orders)


def fct_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the order fact table: cleaned orders with their basket sizes."""
    return open_warehouse(spark, source).fct_orders


def fct_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the order line fact table."""
    return open_warehouse(spark, source).fct_order_items


def fct_campaign_exposures(spark: SparkSession, source: str) -> DataFrame:
    """Return the impression fact table."""
    return open_warehouse(spark, source).fct_campaign_exposures


def fct_experiment_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Return the experiment assignment fact table."""
    return open_warehouse(spark, source).fct_experiment_assignments


def fct_daily_weather(spark: SparkSession, source: str) -> DataFrame:
    """Return the weather and local event fact table."""
    return open_warehouse(spark, source).fct_daily_weather


def dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer dimension, with lifetime order dates, order count and spend."""
    return open_warehouse(spark, source).dim_customers


def dim_menu_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the menu item dimension, with the seasonal flag."""
    return open_warehouse(spark, source).dim_menu_items


def dim_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Return the campaign dimension."""
    return open_warehouse(spark, source).dim_campaigns


def dim_promotions(spark: SparkSession, source: str) -> DataFrame:
    """Return the promotion dimension."""
    return open_warehouse(spark, source).dim_promotions


def dim_locations(spark: SparkSession, source: str) -> DataFrame:
    """Return the store dimension."""
    return open_warehouse(spark, source).dim_locations

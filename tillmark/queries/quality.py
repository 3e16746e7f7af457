"""Data quality checks on the raw tables and marts. A check passes if it returns no rows."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators import checks
from tillmark.operators.cleaning import PURCHASE_KEY
from tillmark.plans import quality
from tillmark.plans.warehouse import open_warehouse
from tillmark.vocabulary import CHANNELS, EXPORT_DATE, MENU_CATEGORIES

RAW_KEYS = {
    "raw_orders": "orderid",
    "raw_order_items": "orderitemid",
    "raw_exposures": "exposureid",
    "raw_customers": "customerid",
    "raw_menu_items": "menuitemid",
}

# (child table, foreign key column, parent table)
RAW_FOREIGN_KEYS = (
    ("raw_orders", "customerid", "raw_customers"),
    ("raw_assignments", "customerid", "raw_customers"),
    ("raw_assignments", "campaignid", "raw_campaigns"),
    ("raw_order_items", "menuitemid", "raw_menu_items"),
    ("raw_order_items", "orderid", "raw_orders"),
)

ACCEPTED_VALUES = (
    ("dim_menu_items", "category", MENU_CATEGORIES),
    ("fct_campaign_exposures", "channel", CHANNELS),
)


def _with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    return rows.select(
        *(F.lit(label).alias(name) for name, label in labels.items()), "*"
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def quality_report(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Run the warehouse's sixteen data tests and report the violations and status of each."""
    warehouse = open_warehouse(spark, source)
    warehouse.compute_once(
        "clean_orders", "order_id", "customer_id", "order_date", "total_amount"
    )
    # No test uses basket sizes, so skip reading the order lines.
    warehouse["fct_orders"] = warehouse.clean_orders
    return quality.quality_report(quality.standard_tests(warehouse, run_date))


def strict_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Run eight additional tests for faults missed by cleaning and the standard tests."""
    warehouse = open_warehouse(spark, source)
    warehouse.compute_once("clean_orders", "order_id", "order_time", *PURCHASE_KEY)
    return quality.quality_report(quality.strict_tests(warehouse))


def quality_before_after(spark: SparkSession, source: str) -> DataFrame:
    """Compare faults in the raw tables and the marts, by fault type."""
    return quality.quality_before_after(open_warehouse(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate key values in the raw tables."""
    warehouse = open_warehouse(spark, source)
    return _union_all(
        checks.check_unique(warehouse[table], key)
        .withColumnRenamed(key, "key_value")
        .transform(_with_labels, table_name=table, column_name=key)
        for table, key in RAW_KEYS.items()
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return staged orders that lack an order ID, a customer ID or a parseable date."""
    orders = open_warehouse(spark, source).stg_orders
    return checks.check_not_null(orders, "order_id", "customer_id", "order_date")


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return foreign key values in the raw tables that have no matching parent row."""
    warehouse = open_warehouse(spark, source)
    return _union_all(
        checks.check_relationship(warehouse[child], column, warehouse[parent])
        .withColumnRenamed(column, "missing_value")
        .transform(_with_labels, table_name=child, column_name=column)
        for child, column, parent in RAW_FOREIGN_KEYS
    )


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Return menu categories and impression channels that are not among the accepted values."""
    warehouse = open_warehouse(spark, source)
    return _union_all(
        checks.check_accepted_values(warehouse[model], column, values)
        .withColumnRenamed(column, "bad_value")
        .transform(_with_labels, model=model, column_name=column)
        for model, column, values in ACCEPTED_VALUES
    )


def check_orders_deduped(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate order IDs before and after deduplication."""
    warehouse = open_warehouse(spark, source)
    models = {"stg_orders": warehouse.stg_orders, "fct_orders": warehouse.clean_orders}
    return _union_all(
        _with_labels(checks.check_orders_deduped(orders), model=model)
        for model, orders in models.items()
    )


def check_customer_order_dates(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return customers whose first and last order dates are reversed or after the run date."""
    return checks.check_customer_order_dates(
        open_warehouse(spark, source).dim_customers, run_date
    )


def check_non_negative_total(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with a negative total, before and after cleaning."""
    warehouse = open_warehouse(spark, source)
    renames = {
        "orderid": "order_id",
        "customerid": "customer_id",
        "totalamount": "total_amount",
    }
    models = {
        "raw_orders": warehouse.raw_orders.withColumnsRenamed(renames),
        "fct_orders": warehouse.clean_orders,
    }
    return _union_all(
        _with_labels(checks.check_non_negative_total(orders), model=model)
        for model, orders in models.items()
    )


def check_order_after_join(spark: SparkSession, source: str) -> DataFrame:
    """Return orders dated before the customer's join date."""
    warehouse = open_warehouse(spark, source)
    return checks.check_order_after_join(
        warehouse.clean_orders, warehouse.stg_customers
    )


def reconcile_order_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return orders where the amount paid differs from the order total."""
    warehouse = open_warehouse(spark, source)
    return checks.reconcile_order_payments(
        warehouse.clean_orders, warehouse.stg_payments
    )

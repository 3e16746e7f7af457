"""Seeded fault injection for the raw tables, with the affected rows flagged."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import faults
from tillmark.operators.cleaning import drop_duplicated_keys
from tillmark.operators.faults import CUSTOMER_KEY, LINE_KEY, ORDER_KEY, SEED
from tillmark.plans import audit, corruption
from tillmark.plans.warehouse import Warehouse
from tillmark.sources.scratch import scratch_folder
from tillmark.vocabulary import EXPORT_DATE


def _orders_with_unique_id(spark: SparkSession, source: str) -> DataFrame:
    """Return raw orders with a unique ID, since only their faults can reach the marts."""
    return drop_duplicated_keys(Warehouse(spark, source).raw_orders, "orderid")


def inject_nulls(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Set 4% of customer emails to null."""
    customers = Warehouse(spark, source).raw_customers
    return faults.inject_nulls(customers, "email", CUSTOMER_KEY, seed=seed)


def inject_whitespace(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Pad 8% of customer names and emails with whitespace."""
    return faults.inject_whitespace(Warehouse(spark, source).raw_customers, seed=seed)


def inject_negatives(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Negate the totals of five orders."""
    orders = Warehouse(spark, source).raw_orders
    return faults.inject_negatives(orders, "totalamount", ORDER_KEY, seed=seed)


def inject_orphans(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Assign a nonexistent menu item ID to four order lines."""
    order_items = Warehouse(spark, source).raw_order_items
    return faults.inject_orphans(order_items, "menuitemid", LINE_KEY, seed=seed)


def inject_backdated_orders(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Return orders with a unique ID, backdating three to before the customer's join date."""
    customers = Warehouse(spark, source).raw_customers
    return faults.inject_backdated_orders(
        _orders_with_unique_id(spark, source), customers, seed=seed
    )


def inject_mixed_dates(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Return orders with a unique ID, converting 10% of their dates to month-first format."""
    orders = _orders_with_unique_id(spark, source)
    return faults.inject_mixed_dates(orders, "orderdate", ORDER_KEY, seed=seed)


def inject_random_case(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Return orders with a unique ID, randomizing the casing of each payment type."""
    return faults.inject_random_case(
        _orders_with_unique_id(spark, source), "paymenttype", ORDER_KEY, seed
    )


def inject_customer_faults(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Set 4% of customer emails to null and pad 8% of names and emails with whitespace."""
    return faults.inject_customer_faults(Warehouse(spark, source).raw_customers, seed)


def inject_double_submits(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Return the duplicates created by resubmitting 1.5% of orders seconds later with new IDs."""
    warehouse = Warehouse(spark, source)
    return faults.inject_double_submits(
        warehouse.raw_orders, warehouse.raw_order_items, seed=seed
    ).copies


def inject_order_faults(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Return unique-ID orders with negated totals, backdating, mixed dates and random casing."""
    warehouse = Warehouse(spark, source)
    corrupted = faults.inject_order_faults(
        warehouse.raw_orders, warehouse.raw_customers, seed
    )
    return corrupted.where("case_style is not null")


def inject_line_faults(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Return order lines with five negated quantities and four orphaned menu item IDs."""
    return faults.inject_line_faults(Warehouse(spark, source).raw_order_items, seed)


def inject_channel_case(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Randomize the casing of each impression's channel."""
    return faults.inject_channel_case(Warehouse(spark, source).raw_exposures, seed)


def fault_manifest(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """List the rows that a seed would corrupt, by fault type, without writing the tables."""
    return corruption.fault_manifest(
        corruption.plant_faults(Warehouse(spark, source), seed)
    )


def inject_faults_with_manifest(
    spark: SparkSession, source: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write corrupted copies of four tables as CSV and return the manifest of injected faults."""
    output = output or scratch_folder(spark, "corrupted")
    return corruption.inject_faults_with_manifest(spark, source, output, seed)


def fault_detection_audit(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Report the rows repaired, flagged by a test or missed for each injected fault type."""
    return audit.fault_detection_audit(spark, source, seed, EXPORT_DATE)

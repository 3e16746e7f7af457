"""Data quality checks. Each returns its violations; an empty result means the check passed."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import to_cents, cents_sum, from_cents
from tillmark.operators.joins import salted_join
from tillmark.operators.shuffles import merge_by_key

# Payment statuses that represent a completed transfer of funds.
RECONCILABLE_STATUSES = ("Settled", "Refunded")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("n_records"))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their counts in ``n_records``."""
    return _value_counts(df, column).where(F.col("n_records") > 1)


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    null_columns = [F.when(F.isnull(column), column) for column in columns]
    return df.where(F.coalesce(*null_columns).isNotNull()).select(
        F.explode(F.array_compact(F.array(*null_columns))).alias("column_name"), "*"
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return non-null foreign keys missing from the parent, with their counts in ``n_records``.

    Values are aggregated before the anti join, so a hot key is looked up only once.
    """
    parent_keys = parent.select(F.col(parent_column or column).alias(column)).distinct()
    return _value_counts(child, column).join(parent_keys, column, "left_anti")


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return non-null values not in ``accepted_values``, with their counts in ``n_records``."""
    return _value_counts(df.where(~F.col(column).isin(list(accepted_values))), column)


def check_orders_deduped(orders: DataFrame) -> DataFrame:
    """Return duplicate order ids with their ``row_count``. Null is treated as an id."""
    order_ids = orders.select("order_id", F.lit(1).alias("row_count"))
    return merge_by_key(order_ids, ["order_id"], {"row_count": F.sum}).where(
        "row_count > 1"
    )


def has_invalid_order_dates(as_of: datetime.date | None = None) -> Column:
    """Check whether ``first_order > last_order`` or ``last_order > as_of`` (default: today)."""
    as_of_date = F.current_date() if as_of is None else F.lit(as_of)
    return (F.col("first_order") > F.col("last_order")) | (
        F.col("last_order") > as_of_date
    )


def check_customer_order_dates(
    dim_customers: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Return customers with invalid first or last order dates."""
    return dim_customers.where(has_invalid_order_dates(as_of)).select(
        "customer_id", "first_order", "last_order"
    )


def check_non_negative_total(orders: DataFrame) -> DataFrame:
    """Return orders with a negative total."""
    return orders.where(F.col("total_amount") < 0).select(
        "order_id", "customer_id", "total_amount"
    )


def check_order_after_join(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders dated before the customer's join date, with the gap in ``days_early``."""
    join_dates = customers.select("customer_id", "join_date")
    return (
        salted_join(orders, join_dates, ["customer_id"], row_id="order_id")
        .where(F.col("order_date") < F.col("join_date"))
        .select("order_id", "customer_id", "order_date", "join_date")
        .withColumn("days_early", F.datediff("join_date", "order_date"))
    )


def reconcile_order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose settled and refunded payments don't sum to the order total.

    Redelivered payment messages are deduplicated before summing.
    """
    payment_totals = (
        payments.where(
            F.col("payment_status").isin(*RECONCILABLE_STATUSES)
            & F.col("amount").isNotNull()
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"), cents_sum("amount").alias("paid_cents")
        )
    )
    mismatch_type = (
        F.when(F.col("payment_count") == 0, "unpaid")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.join(payment_totals, "order_id", "left")
        .fillna(0, ["payment_count", "paid_cents"])
        .where(F.col("paid_cents") != to_cents("total_amount"))
        .withColumn("paid_amount", from_cents("paid_cents"))
        .select("order_id", "total_amount", "payment_count", "paid_amount")
        .withColumn("difference", F.col("paid_amount") - F.col("total_amount"))
        .withColumn("finding", mismatch_type)
    )

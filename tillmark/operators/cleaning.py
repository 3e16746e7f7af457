"""Cleaning transforms for staged data, including three order deduplication strategies."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import second_of_day
from tillmark.functions.numbers import (
    cents_sum,
    money_per_count,
    money_sum,
    null_to_zero,
)
from tillmark.functions.text import trim_to_null
from tillmark.operators.shuffles import merge_by_key
from tillmark.operators.totals import customer_totals

# Orders that match on these columns (null-safe) are treated as the same purchase.
PURCHASE_KEY = (
    "customer_id",
    "store_location_id",
    "promo_id",
    "order_date",
    "total_amount",
)
DOUBLE_SUBMIT_SECONDS = 5


def drop_duplicated_keys(rows: DataFrame, key: str = "order_id") -> DataFrame:
    """Keep the rows whose key is not null and occurs exactly once.

    Uses an aggregate rather than a window so that hot keys are combined before the shuffle. Only
    single-row groups are kept, so ``max`` returns the original values.
    """
    value_aggs = {column: F.max for column in rows.columns if column != key}
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_copies", F.lit(1))
        .transform(merge_by_key, [key], {"_copies": F.sum, **value_aggs})
        .where(F.col("_copies") == 1)
        .select(rows.columns)
    )


def dedupe_keep_earliest(
    rows: DataFrame, key: str = "order_id", order_by: str = "order_time"
) -> DataFrame:
    """Keep the earliest row for each non-null key. The other columns break ties, nulls last.

    Spark selects the first row per key in each map task before the shuffle, so a hot key
    shuffles only one row per task.
    """
    sort_columns = [
        order_by,
        *(column for column in rows.columns if column not in (key, order_by)),
    ]
    window = Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, sort_columns))
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_place", F.row_number().over(window))
        .where(F.col("_place") == 1)
        .drop("_place")
    )


def drop_double_submits(
    orders: DataFrame, max_gap_seconds: int = DOUBLE_SUBMIT_SECONDS
) -> DataFrame:
    """Drop orders within ``max_gap_seconds`` of the previous order with the same purchase key.

    Within the same second, the lower id sorts first. The previous order may itself be dropped,
    and orders with a null date or time are always kept. Orders that differ only by id are
    deduplicated first, so each window partition is bounded by the number of seconds in a day.
    """
    missing_timestamp = F.col("order_date").isNull() | F.col("order_time").isNull()
    non_id_columns = [column for column in orders.columns if column != "order_id"]
    deduped_orders = (
        orders.groupBy(
            *non_id_columns,
            F.when(missing_timestamp, F.col("order_id")).alias("_alone")
        )
        .agg(F.min("order_id").alias("order_id"))
        .withColumn("_second", second_of_day("order_time"))
    )
    window = Window.partitionBy(*PURCHASE_KEY, "_alone").orderBy("_second", "order_id")
    return (
        deduped_orders.withColumn(
            "_gap", F.col("_second") - F.lag("_second").over(window)
        )
        .where(F.col("_gap").isNull() | (F.col("_gap") > max_gap_seconds))
        .select(orders.columns)
    )


def drop_orphan_items(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Keep the staged lines whose item is on the menu."""
    return lines.join(menu, "menu_item_id", "left_semi").select(lines.columns)


def clean_customer_emails(customers: DataFrame) -> DataFrame:
    """Trim spaces from emails and convert blank values to null."""
    return customers.withColumn("email", trim_to_null("email"))


def clean_offer_exposures(exposures: DataFrame) -> DataFrame:
    """Select the exposure columns without filtering; staging already normalises channel casing."""
    return exposures.select(
        "exposure_id", "customer_id", "campaign_id", "channel", "exposure_date"
    )


def dedupe_rule_impact(staged_orders: DataFrame) -> DataFrame:
    """Compare order count, buyers, revenue and average order value across deduplication rules."""
    # Payment type affects the metrics only as a tie-breaker in "keep_earliest".
    unique_orders = drop_duplicated_keys(staged_orders.drop("payment_type_lower"))
    orders_by_rule = {
        "none": staged_orders,
        "keep_earliest": dedupe_keep_earliest(staged_orders),
        "drop_all_copies": unique_orders,
        "drop_double_submits": drop_double_submits(unique_orders),
    }
    rule_metrics = [
        customer_totals(orders).agg(
            F.lit(rule).alias("rule"),
            null_to_zero(F.sum("total_orders")).alias("order_rows"),
            F.count("customer_id").alias("buyers"),
            money_sum("total_spend").alias("revenue"),
            money_per_count(cents_sum("total_spend"), F.sum("priced_orders")).alias(
                "aov"
            ),
        )
        for rule, orders in orders_by_rule.items()
    ]
    return reduce(DataFrame.unionByName, rule_metrics)

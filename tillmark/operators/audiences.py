"""Customer audiences: seasonal buyers, the win-back audience and dashboard customer profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import money_mean, null_to_zero
from tillmark.operators.cleaning import clean_customer_emails
from tillmark.operators.lifetime import with_lifetime_metrics
from tillmark.operators.rfm import rfm_scores, rfm_segments, with_rfm_measures
from tillmark.operators.totals import customer_totals
from tillmark.sources.scratch import checkpoint

LAPSING_SEGMENTS = ("At Risk", "Lost")


def _totals_with_matching_orders(
    orders: DataFrame, lines: DataFrame, items: DataFrame
) -> DataFrame:
    """Return ``customer_totals`` plus ``matching_orders``, the count of orders with any ``items``."""
    matching_line_counts = (
        lines.join(items, "menu_item_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count("*").alias("matching_lines"))
    )
    return customer_totals(
        orders.join(matching_line_counts, "order_id", "left"),
        F.count("matching_lines").alias("matching_orders"),
    )


def seasonal_retention(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Compare average lifetime orders and spend of seasonal buyers with all other customers.

    A seasonal buyer has bought at least one seasonal item. Customers without orders count as
    baseline buyers but do not affect either average.
    """
    totals = _totals_with_matching_orders(orders, lines, menu.where("is_seasonal"))
    buyer_type = F.when(F.col("matching_orders") > 0, "Seasonal Buyer").otherwise(
        "Baseline Buyer"
    )
    return (
        customers.select("customer_id")
        .join(totals, "customer_id", "left")
        .groupBy(buyer_type.alias("bucket"))
        .agg(
            F.avg("total_orders").alias("average_orders"),
            money_mean("total_spend").alias("average_spend"),
        )
    )


def category_buyer_frequency(
    orders: DataFrame, lines: DataFrame, menu: DataFrame, category: str = "Seasonal"
) -> DataFrame:
    """Compare the order frequency of buyers with and without a purchase in a menu category."""
    totals = _totals_with_matching_orders(
        orders, lines, menu.where(F.col("category") == category)
    )
    buyer_type = F.when(F.col("matching_orders") > 0, f"{category}Buyer").otherwise(
        f"Non{category}"
    )
    return (
        totals.where(F.col("customer_id").isNotNull())
        .groupBy(buyer_type.alias("buyer_type"))
        .agg(
            F.avg("total_orders").alias("avg_orders_per_customer"),
            F.count("*").alias("num_customers"),
        )
    )


def seasonal_winback_audience(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    menu: DataFrame,
    segments: Sequence[str] = LAPSING_SEGMENTS,
) -> DataFrame:
    """Return seasonal buyers in a lapsing RFM segment who can be contacted by email."""
    totals = _totals_with_matching_orders(orders, lines, menu.where("is_seasonal"))
    lapsing_buyers = rfm_segments(
        rfm_scores(with_rfm_measures(checkpoint(totals)))
    ).where(F.col("segment").isin(list(segments)) & (F.col("matching_orders") > 0))
    customers_with_email = clean_customer_emails(customers).where(
        F.col("email").contains("@")
    )
    return lapsing_buyers.join(
        customers_with_email.select("customer_id", "email"), "customer_id"
    ).select(
        "customer_id",
        "email",
        "segment",
        F.col("r").alias("recency_days"),
        F.col("m").alias("total_spend"),
        F.col("matching_orders").alias("seasonal_orders"),
    )


def customer_dashboard_profile(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return one row per customer with cohort, lifetime metrics, RFM segment and seasonal flag."""
    totals = checkpoint(
        _totals_with_matching_orders(orders, lines, menu.where("is_seasonal"))
    )
    segments = rfm_segments(rfm_scores(with_rfm_measures(totals))).select(
        "customer_id", "rfm_score", F.col("segment").alias("rfm_segment")
    )
    return (
        customers.select("customer_id", "segment_id")
        .join(with_lifetime_metrics(totals), "customer_id", "left")
        .join(segments, "customer_id", "left")
        .select(
            "customer_id",
            "segment_id",
            month_start("first_order").alias("cohort_month"),
            "total_orders",
            "total_spend",
            "aov",
            "monthly_frequency",
            "rfm_score",
            "rfm_segment",
            (null_to_zero("matching_orders") > 0).alias("is_seasonal_buyer"),
        )
    )

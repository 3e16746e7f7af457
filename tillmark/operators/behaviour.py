"""Purchasing behaviour of the stored customer segments, by category, time and weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import hour_of_day
from tillmark.functions.numbers import (
    to_cents,
    cents_sum,
    from_cents,
    money_per_count,
    money_sum,
    null_to_zero,
    safe_divide,
)
from tillmark.functions.text import segment_name
from tillmark.operators.joins import salted_join, split_join
from tillmark.operators.totals import customer_totals, daily_totals
from tillmark.sources.scratch import checkpoint
from tillmark.vocabulary import AT_RISK, LOYAL, SEGMENT_NAMES

COMPARED_SEGMENTS = (LOYAL, AT_RISK)

# Inclusive (start, end) bounds of each early-visit bucket, in days since the join date.
EARLY_VISIT_BUCKETS = ((0, 7), (8, 14), (15, 30))

_STORE_DAY_KEY = ("store_location_id", "order_date")


def segment_members(customers: DataFrame, segments: Sequence[int]) -> DataFrame:
    """Return ``customer_id`` and ``segment_id`` for customers in the given segments."""
    in_segments = F.col("segment_id").isin(list(segments))
    return customers.where(in_segments).select("customer_id", "segment_id")


def segment_orders(
    customers: DataFrame, orders: DataFrame, segments: Sequence[int]
) -> DataFrame:
    """Filter orders to customers in the given segments and add ``segment_id``."""
    members = segment_members(customers, segments)
    return salted_join(orders, members, ["customer_id"], row_id="order_id")


def _segment_columns() -> list[Column]:
    return [F.col("segment_id"), segment_name().alias("segment_name")]


def _enrich_order_lines(
    orders: DataFrame, lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Join order lines to their orders and menu items."""
    return split_join(lines, orders, "order_id").join(menu, "menu_item_id")


def _share_within(amount_column: str, group_column: str) -> Column:
    return safe_divide(
        amount_column, F.sum(amount_column).over(Window.partitionBy(group_column))
    )


def segment_order_profile(
    customers: DataFrame, orders: DataFrame, segments: Sequence[int] = COMPARED_SEGMENTS
) -> DataFrame:
    """Summarise customers (including non-buyers), orders and average order value per segment."""
    total_orders = null_to_zero(F.sum("total_orders"))
    return (
        segment_members(customers, segments)
        .join(customer_totals(orders), "customer_id", "left")
        .groupBy(*_segment_columns())
        .agg(
            F.count("*").alias("num_customers"),
            total_orders.alias("total_orders"),
            safe_divide(total_orders, F.count("*")).alias("avg_orders_per_customer"),
            money_per_count(cents_sum("total_spend"), F.sum("priced_orders")).alias(
                "avg_order_value"
            ),
        )
    )


def segment_category_mix(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    menu: DataFrame,
    segments: Sequence[int] = COMPARED_SEGMENTS,
) -> DataFrame:
    """Compute line revenue by segment and menu category, with its share of the segment total."""
    return (
        _enrich_order_lines(segment_orders(customers, orders, segments), lines, menu)
        .groupBy(*_segment_columns(), "category")
        .agg(money_sum("line_total").alias("category_revenue"))
        .withColumn(
            "category_share_within_segment",
            _share_within("category_revenue", "segment_id"),
        )
        .orderBy("segment_id", F.desc("category_revenue"), "category")
    )


def segment_daypart_counts(
    customers: DataFrame, orders: DataFrame, segments: Sequence[int] = COMPARED_SEGMENTS
) -> DataFrame:
    """Count orders by segment, weekday name and hour."""
    weekday = F.date_format("order_date", "EEEE").alias("day_of_week")
    return (
        segment_orders(customers, orders, segments)
        .groupBy(
            *_segment_columns(), weekday, hour_of_day("order_time").alias("hour_of_day")
        )
        .agg(F.count("*").alias("order_count"))
        .orderBy("segment_id", "day_of_week", "hour_of_day")
    )


def churn_recency(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count, spend and recency in days per buyer, as of the dataset's latest order."""
    totals = checkpoint(customer_totals(orders))
    latest_order_date = totals.select(F.max("last_order")).scalar()
    return (
        segment_members(customers, tuple(SEGMENT_NAMES))
        .join(totals, "customer_id")
        .select(
            "customer_id",
            *_segment_columns(),
            "total_orders",
            "total_spend",
            F.datediff(latest_order_date, "last_order").alias("days_since_last_order"),
        )
        .orderBy(F.desc("days_since_last_order"), "total_orders", "customer_id")
    )


def early_visit_buckets(
    customers: DataFrame,
    orders: DataFrame,
    buckets: Sequence[tuple[int, int]] = EARLY_VISIT_BUCKETS,
) -> DataFrame:
    """Count customers and orders, bucketed by days from join date to order date."""
    days_since_join = F.datediff("day", "join_date")
    bucket_exprs = [
        F.when(
            days_since_join.between(first, last),
            F.struct(
                F.lit(first).alias("first"),
                F.lit(f"{first}–{last} days").alias("label"),
            ),
        )
        for first, last in buckets
    ]
    return (
        daily_totals(orders)
        .join(customers, "customer_id")
        .withColumn("span", F.coalesce(*bucket_exprs))
        .where(F.col("span").isNotNull())
        .groupBy("span.first", "span.label")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("orders").alias("orders"),
        )
        .orderBy("first")
        .select(
            F.col("label").alias("bucket"),
            F.col("customers").alias("customers_in_bucket"),
            F.col("orders").alias("orders_in_bucket"),
            safe_divide("orders", "customers").alias("avg_orders_per_customer"),
        )
    )


def hour_loyalty_rate(
    customers: DataFrame, orders: DataFrame, segment: int = LOYAL
) -> DataFrame:
    """Compute the share of buyers now loyal, by the earliest hour of day across their orders."""
    earliest_hour = F.min(hour_of_day("order_time")).alias("hour_of_day")
    return (
        orders.groupBy("customer_id")
        .agg(earliest_hour)
        .join(customers, "customer_id")
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("total_new_customers"),
            F.count_if(F.col("segment_id") == segment).alias(
                "customers_who_are_now_loyal"
            ),
        )
        .withColumn(
            "loyal_rate",
            safe_divide("customers_who_are_now_loyal", "total_new_customers"),
        )
        .orderBy("hour_of_day")
    )


def _count_weather_reports(weather: DataFrame) -> DataFrame:
    """Count ``reports`` by store, day and ``weather`` condition."""
    counts = weather.groupBy("location_id", "fact_date", "weather").count()
    return counts.toDF(*_STORE_DAY_KEY, "weather", "reports")


def weather_daypart_counts(
    customers: DataFrame, orders: DataFrame, weather: DataFrame, segment: int = LOYAL
) -> DataFrame:
    """Count a segment's orders by weather and hour, once per report for their store and day."""
    hourly_store_orders = (
        segment_orders(customers, orders, [segment])
        .groupBy(
            "segment_id",
            *_STORE_DAY_KEY,
            hour_of_day("order_time").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("orders"))
    )
    return (
        hourly_store_orders.join(_count_weather_reports(weather), list(_STORE_DAY_KEY))
        .groupBy(*_segment_columns(), "weather", "hour_of_day")
        .agg(F.sum(F.col("orders") * F.col("reports")).alias("order_count"))
        .orderBy("weather", "hour_of_day")
    )


def weather_category_share(
    orders: DataFrame, lines: DataFrame, menu: DataFrame, weather: DataFrame
) -> DataFrame:
    """Sum line revenue by weather and category, counting each order once per store-day report."""
    # Collect the weather conditions into one row per store and day so the join doesn't fan out.
    weather_counts = F.collect_list(F.struct("weather", "reports")).alias("kinds")
    daily_weather = (
        _count_weather_reports(weather).groupBy(*_STORE_DAY_KEY).agg(weather_counts)
    )
    return (
        _enrich_order_lines(
            salted_join(orders, daily_weather, _STORE_DAY_KEY, row_id="order_id"),
            lines,
            menu,
        )
        .select("category", "line_total", F.inline("kinds"))
        .groupBy("weather", "category")
        .agg(
            from_cents(F.sum(to_cents("line_total") * F.col("reports"))).alias(
                "revenue"
            )
        )
        .withColumn("category_share_by_weather", _share_within("revenue", "weather"))
        .orderBy("weather", F.desc("category_share_by_weather"), "category")
    )

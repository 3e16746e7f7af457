"""Historical customer lifetime value (LTV) and dashboard KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import (
    to_cents,
    cents_sum,
    money_per_count,
    null_to_zero,
    safe_divide,
)
from tillmark.operators.totals import customer_totals

DAYS_PER_MONTH = 30


def with_lifetime_metrics(totals: DataFrame) -> DataFrame:
    """Add average order value (AOV), lifespan and monthly frequency to ``customer_totals`` rows.

    ``lifespan_months`` includes both end dates, so a single order gives a monthly frequency of 30.
    """
    lifespan_days = F.datediff("last_order", "first_order")
    lifespan_months = safe_divide(lifespan_days + 1, F.lit(DAYS_PER_MONTH))
    return totals.withColumns(
        {
            "aov": money_per_count(to_cents("total_spend"), "priced_orders"),
            "lifespan_days": lifespan_days,
            "lifespan_months": lifespan_months,
            "monthly_frequency": safe_divide("total_orders", lifespan_months),
        }
    )


def customer_ltv(orders: DataFrame) -> DataFrame:
    """Return the LTV components for each non-null customer id in ``orders``."""
    totals = customer_totals(orders.where(F.col("customer_id").isNotNull()))
    return with_lifetime_metrics(totals).select(
        "customer_id",
        "aov",
        "last_order",
        "first_order",
        "total_orders",
        null_to_zero("total_spend").alias("total_revenue"),
        "lifespan_days",
        "lifespan_months",
        "monthly_frequency",
    )


def _customer_mean_aggregates() -> list[Column]:
    has_customer_id = F.col("customer_id").isNotNull()
    metrics = ("aov", "monthly_frequency", "lifespan_months")
    return [F.avg(F.when(has_customer_id, F.col(metric))) for metric in metrics]


def store_ltv(orders: DataFrame) -> DataFrame:
    """Return the average customer's LTV as mean AOV x mean frequency x mean lifespan.

    This uses the product of means because the mean of the products would just be mean revenue.
    """
    mean_aov, mean_frequency, mean_lifespan = _customer_mean_aggregates()
    return with_lifetime_metrics(customer_totals(orders)).agg(
        mean_aov.alias("average_aov"),
        mean_frequency.alias("average_monthly_frequency"),
        mean_lifespan.alias("average_lifespan_months"),
        (mean_aov * mean_frequency * mean_lifespan).alias("store_ltv"),
    )


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Return a single row with LTV, AOV, distinct customer count and order count."""
    mean_aov, mean_frequency, mean_lifespan = _customer_mean_aggregates()
    return with_lifetime_metrics(customer_totals(orders)).agg(
        (mean_aov * mean_frequency * mean_lifespan).alias("ltv"),
        money_per_count(cents_sum("total_spend"), F.sum("priced_orders")).alias("aov"),
        F.count("customer_id").alias("total_customers"),
        null_to_zero(F.sum("total_orders")).alias("total_orders"),
    )

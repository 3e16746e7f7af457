"""Comparisons between the variants of campaign A/B tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.distributions import normal_upper_tail, zero_small_p_value
from tillmark.functions.numbers import null_to_zero, weighted_mean
from tillmark.operators.campaigns import ATTRIBUTION_DAYS
from tillmark.operators.inference import ALPHA, moments, welch_t_test
from tillmark.operators.totals import daily_totals, totals_from_day
from tillmark.vocabulary import LOYAL


def _orders_after_assignment(
    orders: DataFrame,
    assignments: DataFrame,
    wait_days: int,
    members: DataFrame | None = None,
) -> DataFrame:
    """Count ``assignments`` and subsequent ``orders`` per customer, campaign and variant.

    Orders count from ``wait_days`` after the earliest assignment. A null variant gets zero
    orders. If ``members`` is given, only those customers are processed.
    """
    first_day = F.date_add(F.min("assignment_time").cast("date"), wait_days)
    enrollments = assignments.groupBy("customer_id", "campaign_id", "variant").agg(
        F.count("*").alias("assignments"),
        F.when(F.col("variant").isNotNull(), first_day).alias("day"),
    )
    daily = daily_totals(orders)
    if members is not None:
        enrollments, daily = (
            df.join(members, "customer_id") for df in (enrollments, daily)
        )
    order_counts = totals_from_day(enrollments, daily, ["orders"])
    return order_counts.withColumn("orders", null_to_zero("orders"))


def variant_repeat_visits(
    customers: DataFrame,
    orders: DataFrame,
    assignments: DataFrame,
    segment: int = LOYAL,
) -> DataFrame:
    """Compute a segment's mean order count from the assignment day on, by campaign and variant.

    The mean is weighted by assignment rows, so a customer assigned twice counts twice.
    """
    members = customers.where(F.col("segment_id") == segment).select("customer_id")
    return (
        _orders_after_assignment(
            orders, assignments.dropna(subset=["campaign_id"]), 0, members
        )
        .groupBy("campaign_id", "variant")
        .agg(
            F.count("*").alias("loyal_customers_in_variant"),
            weighted_mean("orders", "assignments").alias("avg_orders_after_exposure"),
        )
    )


def variant_retention(
    orders: DataFrame, assignments: DataFrame, days: int = 14
) -> DataFrame:
    """Compute the mean count of orders placed ``days`` or more after assignment, by variant.

    Campaigns are pooled. For a customer in the same variant of several campaigns, the order
    counts are summed and then weighted by the number of those campaigns.
    """
    return (
        _orders_after_assignment(orders, assignments, wait_days=days)
        .groupBy("customer_id", "variant")
        .agg(F.count("*").alias("placements"), F.sum("orders").alias("orders"))
        .groupBy("variant")
        .agg(
            F.count("customer_id").alias("customers_in_variant"),
            weighted_mean("orders", "placements").alias(f"avg_orders_after_{days}d"),
        )
    )


def _experiment_units(assignments: DataFrame) -> DataFrame:
    """Return the first assignment ``day``, ``in_a`` and ``in_both`` per customer and campaign."""
    assigned_at = F.col("assignment_time")
    first_a_time = F.min(F.when(F.col("variant") == "A", assigned_at))
    return (
        assignments.dropna()
        .where(F.col("variant").isin("A", "B"))
        .groupBy("customer_id", "campaign_id")
        .agg(
            F.min(assigned_at).cast("date").alias("day"),
            first_a_time.eqNullSafe(F.min(assigned_at)).alias("in_a"),
            (first_a_time.isNotNull() & F.bool_or(F.col("variant") == "B")).alias(
                "in_both"
            ),
        )
    )


def experiment_balance_check(assignments: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Check each campaign for sample ratio mismatch and count customers in both variants.

    Uses a chi-square test against an even split. A large imbalance suggests faulty assignment,
    which would bias any comparison. Customers map to variants as in ``variant_spend_test``.
    """
    n_a, n_b = F.col("n_a"), F.col("n_b")
    return (
        _experiment_units(assignments)
        .groupBy("campaign_id")
        .agg(
            F.count_if("in_a").alias("n_a"),
            F.count_if(~F.col("in_a")).alias("n_b"),
            F.count_if("in_both").alias("customers_in_both"),
        )
        .withColumn("chi_square", (n_a - n_b) ** 2 / (n_a + n_b))
        .withColumn(
            "p_value", zero_small_p_value(2 * normal_upper_tail(F.sqrt("chi_square")))
        )
        .withColumn("is_mismatch", F.col("p_value") < alpha)
    )


def variant_spend_test(
    orders: DataFrame,
    assignments: DataFrame,
    days: int = ATTRIBUTION_DAYS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test on post-assignment spend, variant B against A, per campaign.

    A customer belongs to the variant of their earliest assignment, or to A in a tie.
    """
    spend = null_to_zero("cents") / 100
    variant_moments = (
        totals_from_day(
            _experiment_units(assignments), daily_totals(orders), ["cents"], days
        )
        .groupBy("campaign_id")
        .agg(
            moments(F.when(F.col("in_a"), spend)).alias("control"),
            moments(F.when(~F.col("in_a"), spend)).alias("test"),
        )
    )
    return welch_t_test(variant_moments, alpha).select(
        "campaign_id",
        F.col("n_control").alias("n_a"),
        F.col("n_test").alias("n_b"),
        F.col("control.mean").alias("mean_a"),
        F.col("test.mean").alias("mean_b"),
        "t_stat",
        "p_value",
        "is_significant",
    )

"""Cohort, lifetime value, RFM segmentation and audience queries."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import audiences, cohorts, lifetime, rfm
from tillmark.plans.warehouse import open_warehouse


def cohort_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count active customers by monthly acquisition cohort and cohort age."""
    return cohorts.cohort_activity(open_warehouse(spark, source).clean_orders)


def cohort_count_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot active customer counts to one row per cohort and one column per cohort age."""
    return cohorts.cohort_count_matrix(cohort_activity(spark, source))


def cohort_retention_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot retention rates to one row per cohort and one column per cohort age."""
    return cohorts.cohort_retention_matrix(cohort_activity(spark, source))


def cohort_steepest_drop(spark: SparkSession, source: str) -> DataFrame:
    """Find the month of each cohort's largest retention drop, for timing win-back offers."""
    return cohorts.cohort_steepest_drop(cohort_activity(spark, source))


def customer_ltv(spark: SparkSession, source: str) -> DataFrame:
    """Return each buyer's order value, frequency and lifespan."""
    return lifetime.customer_ltv(open_warehouse(spark, source).clean_orders)


def store_ltv(spark: SparkSession, source: str) -> DataFrame:
    """Compute the historical lifetime value of an average customer across the chain."""
    return lifetime.store_ltv(open_warehouse(spark, source).clean_orders)


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the dashboard KPIs: lifetime value, order value, buyers and orders."""
    return lifetime.kpi_summary(open_warehouse(spark, source).clean_orders)


def rfm_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value."""
    return rfm.rfm_metrics(open_warehouse(spark, source).clean_orders)


def rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each buyer's exact quintile scores for recency, frequency and monetary value."""
    return rfm.rfm_scores(rfm_metrics(spark, source))


def rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return each buyer's RFM scores and marketing segment."""
    return rfm.rfm_segments(rfm_scores(spark, source))


def segment_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the number and share of buyers in each marketing segment."""
    return rfm.segment_distribution(rfm_segments(spark, source))


def approx_rfm_edges(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quintile boundaries for scoring customers cheaply at scale."""
    return rfm.approx_rfm_edges(rfm_metrics(spark, source))


def seasonal_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compare lifetime orders and spend for customers with and without a seasonal purchase."""
    marts = open_warehouse(spark, source)
    return audiences.seasonal_retention(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )


def seasonal_winback_audience(spark: SparkSession, source: str) -> DataFrame:
    """Select lapsing seasonal buyers with an email address to target with a retention offer."""
    marts = open_warehouse(spark, source)
    return audiences.seasonal_winback_audience(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )


def category_buyer_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Compare order frequency of buyers who did and did not buy from the Seasonal category."""
    marts = open_warehouse(spark, source)
    return audiences.category_buyer_frequency(
        marts.clean_orders, marts.fct_order_items, marts.dim_menu_items
    )

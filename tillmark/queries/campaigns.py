"""Campaign performance and A/B test queries."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import campaigns, variants
from tillmark.plans.warehouse import open_warehouse


def pre_post_exposure_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compare each exposed customer's spend in the 30 days before and after ad exposure."""
    marts = open_warehouse(spark, source)
    return campaigns.pre_post_exposure_lift(
        marts.clean_orders, marts.fct_campaign_exposures
    )


def segment_trial_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the trial rate of each campaign's promoted item by customer segment."""
    marts = open_warehouse(spark, source)
    return campaigns.segment_trial_rate(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.fct_campaign_exposures,
        marts.dim_campaigns,
    )


def campaign_window_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue from exposed and unexposed customers during each campaign."""
    marts = open_warehouse(spark, source)
    return campaigns.campaign_window_revenue(
        marts.clean_orders, marts.fct_campaign_exposures, marts.dim_campaigns
    )


def channel_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Return orders and revenue after the first impression, by channel."""
    marts = open_warehouse(spark, source)
    return campaigns.channel_conversion(
        marts.clean_orders, marts.fct_campaign_exposures
    )


def exposure_frequency_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Measure conversion by campaign exposure frequency."""
    marts = open_warehouse(spark, source)
    return campaigns.exposure_frequency_conversion(
        marts.clean_orders, marts.fct_campaign_exposures
    )


def spillover_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return customers' post-exposure spend on items that the campaign doesn't promote."""
    marts = open_warehouse(spark, source)
    marts.compute_once("clean_orders", "order_id", "customer_id", "order_date")
    return campaigns.spillover_revenue(
        marts.clean_orders,
        marts.fct_order_items,
        marts.fct_campaign_exposures,
        marts.dim_campaigns,
    )


def variant_repeat_visits(spark: SparkSession, source: str) -> DataFrame:
    """Return loyal customers' visits after assignment, by campaign and variant."""
    marts = open_warehouse(spark, source)
    return variants.variant_repeat_visits(
        marts.stg_customers, marts.clean_orders, marts.fct_experiment_assignments
    )


def variant_retention(spark: SparkSession, source: str) -> DataFrame:
    """Summarise orders placed at least 14 days after assignment, by variant."""
    marts = open_warehouse(spark, source)
    return variants.variant_retention(
        marts.clean_orders, marts.fct_experiment_assignments
    )


def variant_spend_test(spark: SparkSession, source: str) -> DataFrame:
    """Test whether 30-day spend differs between variants A and B of each campaign."""
    marts = open_warehouse(spark, source)
    return variants.variant_spend_test(
        marts.clean_orders, marts.fct_experiment_assignments
    )


def experiment_balance_check(spark: SparkSession, source: str) -> DataFrame:
    """Check each campaign for sample ratio mismatch and count customers in both variants."""
    marts = open_warehouse(spark, source)
    return variants.experiment_balance_check(marts.fct_experiment_assignments)

"""Promotion lift and the supporting statistical tests."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import promotions
from tillmark.plans.warehouse import open_warehouse


def promo_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute order volume, order value and basket size for each promotion and the control."""
    return promotions.promo_lift(open_warehouse(spark, source).fct_orders)


def customer_grain_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate to one observation per customer and promotion group for significance testing."""
    return promotions.customer_grain_metrics(open_warehouse(spark, source).fct_orders)


def repeat_customer_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each promotion group that comes from repeat customers."""
    return promotions.repeat_customer_share(open_warehouse(spark, source).clean_orders)


def distribution_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute sample size, mean, standard deviation and skewness for each promotion group."""
    return promotions.distribution_summary(customer_grain_metrics(spark, source))


def shapiro_wilk(spark: SparkSession, source: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each promotion group."""
    ranked = promotions.rank_units(customer_grain_metrics(spark, source))
    return promotions.shapiro_wilk(ranked).drop("mean", "std", "skewness")


def levene_test(spark: SparkSession, source: str) -> DataFrame:
    """Run Levene's test for equal variances between each promotion group and the control."""
    return promotions.levene_test(
        promotions.rank_units(customer_grain_metrics(spark, source))
    )


def welch_t_test(spark: SparkSession, source: str) -> DataFrame:
    """Run Welch's t-test for each promotion against the control, reporting degrees of freedom."""
    return promotions.welch_t_test(customer_grain_metrics(spark, source))


def glass_delta(spark: SparkSession, source: str) -> DataFrame:
    """Compute each promotion's effect size in units of the control's standard deviation."""
    return promotions.glass_delta(customer_grain_metrics(spark, source))


def adjusted_significance(spark: SparkSession, source: str) -> DataFrame:
    """Apply the Holm and Benjamini-Hochberg corrections to the promotion tests' p-values."""
    report = promotions.significance_report(customer_grain_metrics(spark, source))
    return promotions.adjusted_significance(report)


def order_vs_customer_grain_test(spark: SparkSession, source: str) -> DataFrame:
    """Test order value at both order and customer grain to expose false positives."""
    return promotions.order_vs_customer_grain_test(
        open_warehouse(spark, source).clean_orders
    )

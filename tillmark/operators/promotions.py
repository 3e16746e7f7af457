"""Test the effect of promotions on order value and basket size, with no promotion as the control.

Most orders come from repeat customers and so are not independent. The tests therefore use one
observation per customer and promotion group, as returned by ``customer_grain_metrics``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.numbers import money_mean, safe_divide
from tillmark.functions.text import promo_group
from tillmark.operators import inference
from tillmark.operators.inference import ALPHA
from tillmark.vocabulary import NO_PROMO

METRICS = ("customer_aov", "customer_basket_size")
_WELCH_COLUMNS = ("n_test", "n_control", "mean_diff", "t_stat", "p_value")


def promo_lift(fct_orders: DataFrame) -> DataFrame:
    """Compute order volume, mean order value and mean basket size per promotion group."""
    return fct_orders.groupBy(promo_group().alias("promo_id")).agg(
        F.count("*").alias("total_vol"),
        money_mean("total_amount").alias("aov"),
        F.avg("total_items_in_basket").alias("basket_density"),
    )


def customer_grain_metrics(fct_orders: DataFrame) -> DataFrame:
    """Compute mean order value and basket size per customer and promotion group."""
    return (
        fct_orders.where(F.col("customer_id").isNotNull())
        .groupBy("promo_id", "customer_id")
        .agg(
            money_mean("total_amount").alias("customer_aov"),
            F.avg("total_items_in_basket").alias("customer_basket_size"),
        )
        .withColumn("promo_id", promo_group())
    )


def repeat_customer_share(orders: DataFrame) -> DataFrame:
    """Compute each group's share of orders from customers with multiple orders in that group."""
    order_count = F.col("count")
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("promo_id", "customer_id")
        .count()
        .groupBy(promo_group().alias("promo_id"))
        .agg(
            F.sum(order_count).alias("total_orders"),
            F.sum(F.when(order_count > 1, order_count).otherwise(0)).alias(
                "repeat_orders"
            ),
        )
        .withColumn("repeat_share", safe_divide("repeat_orders", "total_orders"))
    )


def _unpivot_metrics(units: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return units.withColumnsRenamed(
        {"promo_id": "group", "customer_id": "unit"}
    ).unpivot(["group", "unit"], list(metrics), "metric", "value")


def _format_comparisons(results: DataFrame, *columns: str) -> DataFrame:
    label = F.concat(F.lit("Promo "), "group", F.lit(f" vs {NO_PROMO}"))
    return results.where(F.col("control").isNotNull()).select(
        label.alias("comparison"), "metric", *columns
    )


def distribution_summary(
    units: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Summarize sample size, mean, dispersion and skewness per promotion group and metric."""
    summary = inference.distribution_summary(_unpivot_metrics(units, metrics))
    return summary.withColumnRenamed("group", "promo_id")


def rank_units(units: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Rank each group's observations once for reuse by ``shapiro_wilk`` and ``levene_test``."""
    return inference.rank_samples(_unpivot_metrics(units, metrics))


def shapiro_wilk(ranked_units: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return each group's ``distribution_summary`` with a Shapiro-Wilk normality test."""
    return inference.shapiro_wilk(ranked_units, alpha).withColumnRenamed(
        "group", "promo_id"
    )


def levene_test(ranked_units: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Test whether each group's variance equals the control's, as Student's t-test assumes."""
    results = inference.levene_test(ranked_units, NO_PROMO, alpha)
    return _format_comparisons(results, "levene_stat", "levene_p", "is_equal_variance")


def welch_t_test(units: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Run Welch's t-test for each group against the control, including degrees of freedom."""
    pairs = inference.compare_moments(_unpivot_metrics(units, metrics), NO_PROMO)
    return _format_comparisons(
        inference.welch_t_test(pairs), *_WELCH_COLUMNS, "degrees_of_freedom"
    )


def glass_delta(units: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Compute each group's mean difference from the control, in control standard deviations."""
    pairs = inference.compare_moments(_unpivot_metrics(units, metrics), NO_PROMO)
    return _format_comparisons(inference.glass_delta(pairs), "glass_delta")


def significance_report(
    units: DataFrame, metrics: Sequence[str] = METRICS, alpha: float = ALPHA
) -> DataFrame:
    """Report Welch's t-test and the effect size for each group against the control.

    P-values are not adjusted for multiple comparisons. The result is empty without a control.
    """
    pairs = inference.compare_moments(_unpivot_metrics(units, metrics), NO_PROMO)
    results = inference.glass_delta(inference.welch_t_test(pairs, alpha))
    return _format_comparisons(
        results, *_WELCH_COLUMNS, "glass_delta", "is_significant"
    )


def adjusted_significance(report: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Apply Holm and Benjamini-Hochberg corrections to a ``significance_report``."""
    p_value_columns = {
        "is_significant": "p_value",
        "is_significant_holm": "p_holm",
        "is_significant_bh": "p_bh",
    }
    return inference.adjust_p_values(
        report.select("comparison", "metric", "p_value")
    ).withColumns(
        {
            name: F.coalesce(F.col(p) < alpha, F.lit(False))
            for name, p in p_value_columns.items()
        }
    )


def order_vs_customer_grain_test(orders: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Test each promotion's order value at both order grain and customer grain.

    ``is_false_signal`` marks results that are significant only at order grain, where a
    customer's orders are treated as independent.
    """
    valid_orders = orders.dropna(subset=["customer_id", "total_amount"])
    by_order = valid_orders.select(
        "promo_id",
        F.lit("order").alias("metric"),
        F.col("total_amount").cast("double").alias("value"),
    )
    by_customer = (
        valid_orders.groupBy("promo_id", "customer_id")
        .agg(
            F.lit("customer").alias("metric"), money_mean("total_amount").alias("value")
        )
        .drop("customer_id")
    )
    samples = by_order.unionByName(by_customer).withColumn("group", promo_group())
    order_grain_only = F.col("is_significant") == (F.col("metric") == "order")
    return inference.welch_t_test(
        inference.compare_moments(samples, NO_PROMO), alpha
    ).select(
        F.col("group").try_cast("bigint").alias("promo_id"),
        F.col("metric").alias("grain"),
        *_WELCH_COLUMNS,
        "is_significant",
        F.bool_and(order_grain_only)
        .over(Window.partitionBy("group"))
        .alias("is_false_signal"),
    )

"""Statistical tests on samples of any size.

``samples`` are in long format, with columns ``group``, ``metric``, ``unit`` (the observation unit)
and ``value``. Null values are ignored, but their group still appears in the results. Each test
reduces a sample to a few aggregates and computes its statistic from them. An undefined statistic
is null, never NaN.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.distributions import (
    normal_quantile,
    normal_upper_tail,
    evaluate_polynomial,
    zero_small_p_value,
    student_two_tails,
)
from tillmark.functions.numbers import null_to_zero, safe_divide
from tillmark.operators.ranking import with_position

ALPHA = 0.05
SAMPLE_KEY = ("group", "metric")

# Shapiro-Wilk polynomial coefficients, constant term first (Royston 1995, algorithm AS R94).
_OUTER_WEIGHT = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_SAMPLE_LIMIT = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_STD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_STD = (-0.4803, -0.082676, 0.0030302)


def _mean(value: Column) -> Column:
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def _variance(value: Column) -> Column:
    """Return the sample variance, which is exactly zero for a constant sample.

    Merging partial aggregates adds rounding error, so constant samples are detected by min == max.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))


def moments(value: Column) -> Column:
    """Aggregate non-null values into a struct of ``n``, ``mean`` and sample ``variance``."""
    return F.struct(
        F.count(value).alias("n"),
        _mean(value).alias("mean"),
        _variance(value).alias("variance"),
    )


def _join_control(summaries: DataFrame, control_group: str) -> DataFrame:
    """Pair each non-control ``test`` summary with its metric's ``control`` summary, null if absent."""
    is_control = F.col("group") == control_group
    metric_window = Window.partitionBy("metric")
    control_summary = F.first(F.when(is_control, F.col("test")), ignorenulls=True)
    return summaries.withColumn("control", control_summary.over(metric_window)).where(
        ~is_control
    )


def compare_moments(samples: DataFrame, control_group: str) -> DataFrame:
    """Return the ``test`` and ``control`` moments for each metric and non-control group."""
    summaries = samples.groupBy(*SAMPLE_KEY).agg(moments(F.col("value")).alias("test"))
    return _join_control(summaries, control_group)


def welch_t_test(comparisons: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add Welch's two-sided t-test of ``test`` minus ``control`` to rows of moments.

    The test is undefined when either sample has fewer than two values or both are constant.
    """
    test, control = F.col("test"), F.col("control")
    mean_diff = test["mean"] - control["mean"]
    test_se_sq = safe_divide(test["variance"], test["n"])
    control_se_sq = safe_divide(control["variance"], control["n"])
    dof = safe_divide(
        (test_se_sq + control_se_sq) ** 2,
        safe_divide(test_se_sq**2, test["n"] - 1)
        + safe_divide(control_se_sq**2, control["n"] - 1),
    )
    return (
        comparisons.withColumns(
            {
                "n_test": test["n"],
                "n_control": null_to_zero(control["n"]),
                "mean_diff": mean_diff,
                "t_stat": safe_divide(mean_diff, F.sqrt(test_se_sq + control_se_sq)),
                "degrees_of_freedom": dof,
            }
        )
        .withColumn(
            "p_value",
            zero_small_p_value(
                student_two_tails(F.col("t_stat"), F.col("degrees_of_freedom"))
            ),
        )
        .withColumn(
            "is_significant", F.coalesce(F.col("p_value") < alpha, F.lit(False))
        )
    )


def glass_delta(comparisons: DataFrame) -> DataFrame:
    """Add Glass's delta (mean difference / control standard deviation) to rows of moments."""
    mean_diff = F.col("test.mean") - F.col("control.mean")
    return comparisons.withColumn(
        "glass_delta", safe_divide(mean_diff, F.sqrt("control.variance"))
    )


def adjust_p_values(tests: DataFrame) -> DataFrame:
    """Add ``p_holm`` and ``p_bh``, correcting for multiple testing across all non-null p-values.

    Holm controls the family-wise error rate and Benjamini-Hochberg the false discovery rate.
    The windows process only one row per test.
    """
    p = F.col("p_value")
    position = F.col("_position")
    family_size = F.col("_family")
    family_window = Window.partitionBy(p.isNull())
    holm = F.max(
        F.when(p.isNotNull(), F.least((family_size - position + 1) * p, F.lit(1.0)))
    )
    rank_columns = {
        "_position": F.row_number().over(family_window.orderBy(p)),
        "_family": F.count(p).over(family_window),
    }
    adjusted = {
        "p_holm": holm.over(family_window.orderBy(p)),
        "p_bh": F.min(family_size * p / position).over(family_window.orderBy(p.desc())),
    }
    return tests.withColumns(rank_columns).withColumns(adjusted).drop(*rank_columns)


def _distribution_aggregates() -> list[Column]:
    return [
        F.count("value").alias("n"),
        _mean(F.col("value")).alias("mean"),
        F.sqrt(_variance(F.col("value"))).alias("std"),
        F.when(F.min("value") < F.max("value"), F.skewness("value")).alias("skewness"),
    ]


def distribution_summary(samples: DataFrame) -> DataFrame:
    """Return each sample's size, mean, sample standard deviation and (biased) skewness."""
    return samples.groupBy(*SAMPLE_KEY).agg(*_distribution_aggregates())


def rank_samples(samples: DataFrame) -> DataFrame:
    """Add each value's sorted ``position`` within its sample and the sample's ``group_size``.

    This is the expensive step of ``shapiro_wilk`` and ``levene_test``, which can share the result.
    """
    flagged = samples.withColumn("_missing", F.col("value").isNull())
    return with_position(flagged, ["value", "unit"], [*SAMPLE_KEY, "_missing"]).drop(
        "_missing"
    )


def _value_at(position: Column | int) -> Column:
    return F.max(F.when(F.col("position") == position, F.col("value")))


def _shapiro_stat() -> Column:
    """Compute W from aggregates, with Royston's correction of the outer one or two weight pairs."""
    n, outer_score, second_score, score_squares = map(
        F.col, ("n", "outer_score", "second_score", "score_squares")
    )
    span = F.col("span")
    second_span = F.col("second_span")
    outer_weight = outer_score / F.sqrt(score_squares) + evaluate_polynomial(
        1 / F.sqrt(n), _OUTER_WEIGHT
    )
    second_weight = second_score / F.sqrt(score_squares) + evaluate_polynomial(
        1 / F.sqrt(n), _SECOND_WEIGHT
    )
    second_score, second_weight = (
        F.when(n > 5, term).otherwise(0) for term in (second_score, second_weight)
    )
    inner_scale = F.sqrt(
        (1 - 2 * outer_weight**2 - 2 * second_weight**2)
        / (score_squares - 2 * outer_score**2 - 2 * second_score**2)
    )
    inner_sum = (
        F.col("score_products") - outer_score * span - second_score * second_span
    )
    weighted_sum = F.when(n == 3, math.sqrt(0.5) * span).otherwise(
        outer_weight * span + second_weight * second_span + inner_scale * inner_sum
    )
    stat = weighted_sum**2 / ((n - 1) * F.col("std") ** 2)
    return F.when((n >= 3) & (span > 0), F.least(stat, F.lit(1.0)))


def _shapiro_z(stat: Column, n: Column) -> Column:
    """Transform W to a z-score that is standard normal for normal samples with n >= 4."""
    log_complement = F.log(1 - stat)
    centered_small = -F.log(
        evaluate_polynomial(n, _SMALL_SAMPLE_LIMIT) - log_complement
    ) - evaluate_polynomial(n, _SMALL_SAMPLE_MEAN)
    centered_large = log_complement - evaluate_polynomial(F.log(n), _LARGE_SAMPLE_MEAN)
    return F.when(
        n <= 11,
        safe_divide(
            centered_small, F.exp(evaluate_polynomial(n, _SMALL_SAMPLE_LOG_STD))
        ),
    ).otherwise(
        safe_divide(
            centered_large, F.exp(evaluate_polynomial(F.log(n), _LARGE_SAMPLE_LOG_STD))
        )
    )


def shapiro_wilk(ranked: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return the ``distribution_summary`` of ranked samples with the Shapiro-Wilk normality test.

    The test uses the full sample and is undefined for constant samples or fewer than three values.
    The p-value approximation was fitted on up to 5,000 values and is extrapolated beyond that.
    """
    position = F.col("position")
    size = F.col("group_size")
    value = F.col("value")
    score = F.col("score")
    summaries = (
        ranked.withColumn(
            "level", F.when(value.isNotNull(), (position - 0.375) / (size + 0.25))
        )
        .withColumn("score", normal_quantile(F.col("level")))
        .groupBy(*SAMPLE_KEY)
        .agg(
            *_distribution_aggregates(),
            F.sum(score * score).alias("score_squares"),
            # Scores sum to zero, so this equals their inner product with the values.
            (F.covar_pop(score, value) * F.count(value)).alias("score_products"),
            F.max(score).alias("outer_score"),
            F.max(F.when(position < size, score)).alias("second_score"),
            (F.max(value) - F.min(value)).alias("span"),
            (_value_at(size - 1) - _value_at(2)).alias("second_span"),
        )
    )
    stat, n = F.col("shapiro_stat"), F.col("n")
    exact_p_n3 = F.greatest(6 / math.pi * F.asin(F.sqrt(stat)) - 2, F.lit(0.0))
    p_value = (
        F.when(stat.isNull(), None)
        .when(stat == 1, 1.0)
        .when(n == 3, exact_p_n3)
        .otherwise(normal_upper_tail(F.col("z")))
    )
    return (
        summaries.withColumn("shapiro_stat", _shapiro_stat())
        .withColumn("z", _shapiro_z(stat, n))
        .withColumn("shapiro_p", zero_small_p_value(p_value))
        .select(
            *SAMPLE_KEY, "n", "mean", "std", "skewness", "shapiro_stat", "shapiro_p"
        )
        .withColumn("is_normal", F.col("shapiro_p") >= alpha)
    )


def _median_deviation_stats() -> Column:
    """Aggregate absolute deviations from the median into ``n``, ``mean`` and ``deviations``.

    The struct's ``deviations`` field is their centered sum of squares. Within each half of a sorted
    sample they have the same variance as the values, so per-half moments avoid a second pass.
    """
    position = F.col("position")
    size = F.col("group_size")
    value = F.col("value")
    midpoint = F.expr("(group_size + 1) div 2")
    lower = F.when(position <= midpoint, value)
    upper = F.when(position > midpoint, value)
    low_median = _value_at(midpoint)
    high_median = _value_at(size + 1 - midpoint)
    median = (low_median + high_median) / 2
    n = F.count(value)
    n_lower = F.count(lower)
    n_upper = F.count(upper)
    lower_mean_dev = median - F.avg(lower)
    upper_mean_dev = null_to_zero(F.avg(upper) - median)
    sum_of_squares = (
        n_lower * F.var_pop(lower)
        + n_upper * F.var_pop(upper)
        + safe_divide(n_lower, n) * n_upper * (lower_mean_dev - upper_mean_dev) ** 2
    )
    has_equal_deviations = (F.min(value) == low_median) & (F.max(value) == high_median)
    return F.struct(
        n.alias("n"),
        safe_divide(n_lower * lower_mean_dev + n_upper * upper_mean_dev, n).alias(
            "mean"
        ),
        F.when(has_equal_deviations, 0.0).otherwise(sum_of_squares).alias("deviations"),
    )


def levene_test(
    ranked: DataFrame, control_group: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Levene's equal-variance test for each group against the control, using exact medians.

    The test is undefined when either sample is empty or both have constant absolute deviations.
    """
    summaries = ranked.groupBy(*SAMPLE_KEY).agg(_median_deviation_stats().alias("test"))
    test, control = F.col("test"), F.col("control")
    dof = test["n"] + control["n"] - 2
    ss_between = (
        safe_divide(test["n"], test["n"] + control["n"])
        * control["n"]
        * (test["mean"] - control["mean"]) ** 2
    )
    return (
        _join_control(summaries, control_group)
        .withColumn(
            "levene_stat",
            safe_divide(dof * ss_between, test["deviations"] + control["deviations"]),
        )
        # With two samples, F is the square of Student's t.
        .withColumn(
            "levene_p",
            zero_small_p_value(student_two_tails(F.sqrt("levene_stat"), dof)),
        )
        .withColumn("is_equal_variance", F.col("levene_p") >= alpha)
    )

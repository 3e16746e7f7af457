"""Validate the statistical tests against published values and reference implementations."""

import math
import random
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from tests import textbook
from tests.comparing import assert_rows_equal, run_duckdb_sql
from tests.made_up import table
from tillmark.functions import distributions
from tillmark.operators import inference, variants
from tillmark.operators.promotions import (
    customer_grain_metrics,
    distribution_summary,
    glass_delta,
    order_vs_customer_grain_test,
    significance_report,
    welch_t_test,
)
from tillmark.queries import campaigns, jobs, promotions
from tillmark.queries.definitions import inline_dependencies

TOLERANCE = 1e-6


def make_samples(spark, groups: dict):
    rows = [
        (group, "x", unit, value)
        for group, values in groups.items()
        for unit, value in enumerate(values)
    ]
    return table(spark, "group string, metric string, unit int, value double", *rows)


def to_fractions(values) -> list[Fraction]:
    return [Fraction(str(value)) for value in values if value is not None]


def promotion_samples(source) -> dict[tuple[str, str], list[Fraction]]:
    """Return exact per-customer means, keyed by promotion group and metric."""
    sql = """-- uses: fct_orders
        SELECT coalesce(promo_id::VARCHAR, 'No_Promo'), list(total_amount),
            list(total_items_in_basket)
        FROM fct_orders WHERE customer_id IS NOT NULL GROUP BY promo_id, customer_id"""
    samples = defaultdict(list)
    for group, totals, basket_sizes in run_duckdb_sql(inline_dependencies(sql), source)[
        1
    ]:
        for metric, values in (
            ("customer_aov", totals),
            ("customer_basket_size", basket_sizes),
        ):
            values = to_fractions(values)
            samples[group, metric] += [sum(values) / len(values)] if values else []
    return samples


def iter_control_comparisons(source):
    samples = promotion_samples(source)
    for (group, metric), sample in samples.items():
        if group != "No_Promo":
            yield f"Promo {group} vs No_Promo", metric, sample, samples[
                "No_Promo", metric
            ]


def is_significant(p) -> bool:
    return p is not None and p < 0.05


def is_not_significant(p) -> bool | None:
    return None if p is None else p >= 0.05


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    levels = [1e-14, 1e-9, 0.001, 0.074, 0.076, 0.3, 0.5, 0.9, 0.999, 1 - 1e-12]
    quantiles = table(spark, "p double", *zip(levels)).select(
        "p", distributions.normal_quantile(F.col("p"))
    )
    assert_rows_equal(
        quantiles, [(p, textbook.NORMAL.inv_cdf(p)) for p in levels], tolerance=1e-13
    )


def test_student_t_p_values_from_one_to_a_trillion_degrees_of_freedom(spark):
    cases = [
        (1.0, 1.0, 0.5),
        (-2.0, 2.0, 1 - 2 / math.sqrt(6)),
        (0.0, 7.5, 1.0),
        (3.1, 903.6, textbook.student_t_two_tailed_p(3.1, 903.6)),
        (1.96, 1e12, math.erfc(1.96 / math.sqrt(2))),
        (None, 3.0, None),
    ]
    p_values = table(spark, "t double, freedom double, p double", *cases).withColumn(
        "p", distributions.student_two_tails(F.col("t"), F.col("freedom"))
    )
    assert_rows_equal(p_values, cases)


def test_student_t_p_values_have_low_relative_error_for_small_and_large_t(spark):
    cases = [
        (t, dof, textbook.student_t_two_tailed_p(t, dof))
        for t in (0.01, 0.7, 2.5, 7.0)
        for dof in (1.0, 1.3, 4.8, 60.0, 2500.0)
    ]
    cases += [
        (1e6, 1.0, 2 * math.atan(1e-6) / math.pi),
        (7.0, 1e15, math.erfc(7 / math.sqrt(2))),
    ]
    ratios = table(spark, "t double, freedom double, p double", *cases).select(
        distributions.student_two_tails(F.col("t"), F.col("freedom")) / F.col("p")
    )
    assert_rows_equal(ratios, [[1.0]] * len(cases))


def test_two_sample_statistics_match_worked_example(spark):
    samples = make_samples(
        spark, {"control": [1, 2, 3, 4, 5], "test": [2, 4, 6, 8, 15, None]}
    )
    pairs = inference.compare_moments(samples, "control")
    welch = inference.glass_delta(inference.welch_t_test(pairs))
    assert_rows_equal(
        welch.select("t_stat", "degrees_of_freedom", "p_value", "glass_delta"),
        [(1.7056057308, 4.7920792079, 0.1513351492, 2.5298221281)],
    )
    levene = inference.levene_test(inference.rank_samples(samples), "control")
    assert_rows_equal(levene.select("levene_stat", "levene_p"), [(1.936, 0.2015733426)])


def test_shapiro_wilk_matches_original_paper_example(spark):
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    result = inference.shapiro_wilk(
        inference.rank_samples(make_samples(spark, {"men": weights}))
    )
    assert_rows_equal(
        result.select("shapiro_stat", "shapiro_p"),
        [(0.788815, 0.006704)],
        tolerance=1e-4,
    )


def test_shapiro_wilk_and_levene_match_reference_on_small_samples(spark):
    rng = random.Random(3)
    groups = {
        str(n): [round(rng.gauss(9, 2), 2) for _ in range(n)] + [None]
        for n in range(15)
    }
    groups |= {"constant": [0.1] * 7, "two_values": [0.1, 0.7] * 3}
    ranked = inference.rank_samples(make_samples(spark, groups))
    assert_rows_equal(
        inference.shapiro_wilk(ranked).select("group", "shapiro_stat", "shapiro_p"),
        [
            (group, *textbook.shapiro_wilk_test(to_fractions(values)))
            for group, values in groups.items()
        ],
        tolerance=TOLERANCE,
    )
    for control in ("0", "1", "2", "9"):
        assert_rows_equal(
            inference.levene_test(ranked, control).select(
                "group", "levene_stat", "levene_p"
            ),
            [
                (
                    group,
                    *textbook.levene_test(
                        to_fractions(values), to_fractions(groups[control])
                    ),
                )
                for group, values in groups.items()
                if group != control
            ],
            tolerance=TOLERANCE,
        )


ORDERS_SCHEMA = "promo_id long, customer_id long, total_amount decimal(10,2), total_items_in_basket long"


def test_equal_means_from_different_order_counts_have_zero_variance(spark):
    rows = [
        (promo_id, n, "0.10", 1)
        for promo_id in (None, 1)
        for n in (1, 3, 7)
        for _ in range(n)
    ]
    report = significance_report(
        customer_grain_metrics(table(spark, ORDERS_SCHEMA, *rows))
    )
    expected = [(0.0, None, None, None, False)] * 2
    assert_rows_equal(report.select(report.columns[4:]), expected)


def test_constant_samples_have_zero_variance_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    orders = spark.range(6000, numPartitions=4).selectExpr(
        "nullif(id % 13, 0) promo_id",
        "id customer_id",
        "cast(15.63 + id % 13 * 0.95 as decimal(10,2)) total_amount",
        "1L total_items_in_basket",
        "date'2024-01-02' order_date",
    )
    assignments = orders.selectExpr(
        "customer_id",
        "customer_id % 13 campaign_id",
        "if(customer_id % 2 = 0, 'A', 'B') variant",
        "timestamp_ntz'2024-01-01 08:00' assignment_time",
    )
    customer_metrics = customer_grain_metrics(orders)
    constant_spend_orders = orders.withColumn("total_amount", F.expr("3.95"))
    variant_report = variants.variant_spend_test(constant_spend_orders, assignments)
    for report in (
        significance_report(customer_metrics),
        order_vs_customer_grain_test(orders),
        variant_report,
    ):
        results = report.select("t_stat", "p_value", "is_significant").collect()
        assert set(results) == {(None, None, False)}
    assert {row.p_value for row in welch_t_test(customer_metrics).collect()} == {None}
    assert {row.glass_delta for row in glass_delta(customer_metrics).collect()} == {
        None
    }
    assert {row.std for row in distribution_summary(customer_metrics).collect()} == {
        0.0
    }


def test_multiple_testing_corrections_match_worked_example(spark):
    expected = [
        (0.005, 0.025, 0.025),
        (0.03, 0.12, 0.05),
        (0.03, 0.12, 0.05),
        (0.6, 1.0, 0.7),
        (0.7, 1.0, 0.7),
        (None, None, None),
    ]
    p_values = table(spark, "p_value double", *(row[:1] for row in reversed(expected)))
    assert_rows_equal(inference.adjust_p_values(p_values), expected)


def test_adjusted_significance(spark, source):
    comparisons = [
        (*labels, textbook.welch(a, b)[2])
        for *labels, a, b in iter_control_comparisons(source)
    ]
    p_values = sorted(p for *_, p in comparisons if p is not None)
    expected = []
    for label, metric, p in comparisons:
        holm = bh = None
        if p is not None:
            holm = min(
                1.0,
                max((len(p_values) - j) * q for j, q in enumerate(p_values) if q <= p),
            )
            bh = min(
                len(p_values) * q / (j + 1) for j, q in enumerate(p_values) if q >= p
            )
        expected.append(
            (label, metric, p, holm, bh, *map(is_significant, (p, holm, bh)))
        )
    assert_rows_equal(
        promotions.adjusted_significance(spark, source), expected, tolerance=TOLERANCE
    )


def test_experiment_balance(spark, source):
    sql = """
        SELECT campaignid, count_if(arm = 'A'), count_if(arm = 'B'), count_if(arms = 2) FROM (
            SELECT campaignid, first(variant ORDER BY assignedat, variant) AS arm,
                count(DISTINCT variant) AS arms
            FROM raw_assignments WHERE variant IN ('A', 'B') AND COLUMNS(*) IS NOT NULL
            GROUP BY campaignid, customerid
        ) GROUP BY campaignid"""
    expected = []
    for campaign_id, n_a, n_b, n_both in run_duckdb_sql(sql, source)[1]:
        chi_square = (n_a - n_b) ** 2 / (n_a + n_b)
        p = math.erfc(math.sqrt(chi_square / 2))
        expected.append(
            (campaign_id, n_a, n_b, n_both, chi_square, p * (p >= 1e-12), p < 0.05)
        )
    assert_rows_equal(campaigns.experiment_balance_check(spark, source), expected)


def test_significance_report_is_empty_without_control_group(spark):
    orders = table(spark, ORDERS_SCHEMA, (1, 1, "2.00", 1), (1, 2, "3.00", 2))
    assert significance_report(customer_grain_metrics(orders)).isEmpty()


def test_significance_report(spark, source):
    expected = []
    for label, metric, treatment, control in iter_control_comparisons(source):
        mean_diff, t, p, _ = textbook.welch(treatment, control)
        sample_sizes = len(treatment), len(control)
        expected.append(
            (label, metric, *sample_sizes, mean_diff, t, p, is_significant(p))
        )
    report = jobs.significance_report(spark, source)
    assert_rows_equal(report.drop("glass_delta"), expected, tolerance=TOLERANCE)
    assert_rows_equal(
        report.select("comparison", "metric", "glass_delta"),
        promotions.glass_delta(spark, source),
    )


def test_welch_t_test(spark, source):
    expected = [
        (
            label,
            metric,
            len(treatment),
            len(control),
            *textbook.welch(treatment, control),
        )
        for label, metric, treatment, control in iter_control_comparisons(source)
    ]
    assert_rows_equal(
        promotions.welch_t_test(spark, source), expected, tolerance=TOLERANCE
    )


def test_levene_test(spark, source):
    expected = []
    for label, metric, treatment, control in iter_control_comparisons(source):
        stat, p = textbook.levene_test(treatment, control)
        expected.append((label, metric, stat, p, is_not_significant(p)))
    assert_rows_equal(
        promotions.levene_test(spark, source), expected, tolerance=TOLERANCE
    )


def test_shapiro_wilk(spark, source):
    expected = []
    for key, sample in promotion_samples(source).items():
        stat, p = textbook.shapiro_wilk_test(sample)
        expected.append((*key, len(sample), stat, p, is_not_significant(p)))
    assert_rows_equal(
        promotions.shapiro_wilk(spark, source), expected, tolerance=TOLERANCE
    )


def test_assumption_report_returns_summary_and_writes_levene_csv(
    spark, awkward, tmp_path
):
    report = jobs.assumption_report(spark, awkward, str(tmp_path))
    assert_rows_equal(
        report.select(report.columns[:6]),
        promotions.distribution_summary(spark, awkward),
    )
    assert_rows_equal(
        report.drop("mean", "std", "skewness"), promotions.shapiro_wilk(spark, awkward)
    )
    levene = promotions.levene_test(spark, awkward)
    stored = spark.read.csv(
        str(tmp_path / "levene_test.csv"), levene.schema, header=True
    )
    assert_rows_equal(stored, levene)


def test_order_vs_customer_grain_test(spark, source):
    sql = """-- uses: clean_orders
        SELECT promo_id, list(total_amount) FROM clean_orders
        WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY promo_id, customer_id"""
    samples = defaultdict(lambda: {"order": [], "customer": []})
    for promo_id, totals in run_duckdb_sql(inline_dependencies(sql), source)[1]:
        samples[promo_id]["order"] += to_fractions(totals)
        samples[promo_id]["customer"].append(sum(to_fractions(totals)) / len(totals))
    control = samples.pop(None, {"order": [], "customer": []})
    expected = []
    for promo_id, treatment in samples.items():
        results = {
            grain: textbook.welch(treatment[grain], control[grain])[:3]
            for grain in treatment
        }
        significant = {grain: is_significant(p) for grain, (_, _, p) in results.items()}
        is_false_positive = significant["order"] and not significant["customer"]
        for grain, result in results.items():
            sample_sizes = len(treatment[grain]), len(control[grain])
            expected.append(
                (
                    promo_id,
                    grain,
                    *sample_sizes,
                    *result,
                    significant[grain],
                    is_false_positive,
                )
            )
    assert_rows_equal(
        promotions.order_vs_customer_grain_test(spark, source),
        expected,
        tolerance=TOLERANCE,
    )


def test_variant_spend_test(spark, source):
    sql = """-- uses: clean_orders, fct_experiment_assignments
        SELECT campaign_id, variant, (
            SELECT coalesce(sum(total_amount), 0) FROM clean_orders AS o
            WHERE o.customer_id = a.customer_id
                AND order_date - assignment_time::DATE BETWEEN 0 AND 30
        )
        FROM fct_experiment_assignments AS a
        WHERE customer_id + campaign_id IS NOT NULL AND assignment_time IS NOT NULL
            AND variant IN ('A', 'B')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, campaign_id ORDER BY assignment_time, variant
        )"""
    samples = defaultdict(lambda: {"A": [], "B": []})
    for campaign_id, variant, spend in run_duckdb_sql(inline_dependencies(sql), source)[
        1
    ]:
        samples[campaign_id][variant].append(Fraction(spend))
    expected = []
    for campaign_id, spend_by_variant in samples.items():
        a, b = spend_by_variant.values()
        _, t, p, _ = textbook.welch(b, a)
        means = textbook.mean(a), textbook.mean(b)
        expected.append((campaign_id, len(a), len(b), *means, t, p, is_significant(p)))
    assert_rows_equal(
        campaigns.variant_spend_test(spark, source), expected, tolerance=TOLERANCE
    )

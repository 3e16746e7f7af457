"""Tests for analytics on small order datasets with hand-calculated expected results."""

import itertools
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from tests.comparing import assert_rows_equal, run_duckdb_sql
from tests.made_up import table
from tillmark.operators import (
    baskets,
    behaviour,
    campaigns,
    cohorts,
    lifetime,
    promotions,
    rfm,
)
from tillmark.queries import customers, jobs
from tillmark.queries.definitions import get_query_sql, inline_dependencies


@pytest.fixture
def orders(spark):
    return table(
        spark,
        "order_id long, customer_id long, promo_id long, order_date date, order_time string,"
        " total_amount decimal(10,2), total_items_in_basket long",
        (1, 1, None, "2024-01-31", "15:00:00", "10.00", 2),
        (2, 1, 1, "2024-02-01", "07:30:00", "20.00", 1),
        (3, 2, None, "2024-01-10", "07:00:00", "6.00", None),
        (4, 2, 2, "2024-03-09", None, "12.00", 3),
        (5, 3, 1, "2024-02-15", None, "9.00", 2),
    )


def test_promo_lift_excludes_orders_without_items_from_mean_basket_size(orders):
    expected = [("No_Promo", 2, 8.0, 2.0), ("1", 2, 14.5, 1.5), ("2", 1, 12.0, 3.0)]
    assert_rows_equal(promotions.promo_lift(orders), expected)


def test_cohort_matrices_count_calendar_months_and_leave_gaps_null(orders):
    activity = cohorts.cohort_activity(orders)
    retention = cohorts.cohort_retention_matrix(activity)
    assert retention.columns == ["cohort_month", "Month_0", "Month_1", "Month_2"]
    assert_rows_equal(
        retention,
        [("2024-01", 1.0, 0.5, 0.5), ("2024-02", 1.0, None, None)],
        ordered=True,
    )
    counts = cohorts.cohort_count_matrix(activity)
    assert_rows_equal(
        counts, [("2024-01", 2, 1, 1), ("2024-02", 1, None, None)], ordered=True
    )


def test_cohort_matrices_pivot_activity_in_numeric_column_order(spark, source):
    _, activity = run_duckdb_sql(get_query_sql("cohort_activity"), source)
    cells = {(f"{month:%Y-%m}", index): count for month, index, count in activity}
    months, indexes = (sorted({cell[axis] for cell in cells}) for axis in (0, 1))
    counts = [
        (month, *(cells.get((month, index)) for index in indexes)) for month in months
    ]
    retention = [(month, *(n and n / row[0] for n in row)) for month, *row in counts]
    assert_rows_equal(
        customers.cohort_count_matrix(spark, source), counts, ordered=True
    )
    assert_rows_equal(
        customers.cohort_retention_matrix(spark, source), retention, ordered=True
    )


def test_inactive_month_counts_as_zero_retention(orders):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_rows_equal(
        cohorts.cohort_steepest_drop(cohorts.cohort_activity(orders)),
        [
            (january, 1, 0.5, 0.5, True),
            (january, 2, 0.5, 0.0, False),
            (february, 1, 0.0, 1.0, True),
        ],
    )


def test_store_ltv_is_product_of_means(orders):
    assert_rows_equal(
        lifetime.store_ltv(orders), [(11.0, 61 / 3, 0.7, 11 * 61 / 3 * 0.7)]
    )


def test_recency_is_relative_to_day_after_latest_order(orders):
    assert_rows_equal(
        rfm.rfm_metrics(orders), [(1, 38, 2, 30), (2, 1, 2, 18), (3, 24, 1, 9)]
    )


def test_loyalty_rate_uses_minimum_hour_not_first_order_hour(spark, orders):
    accounts = table(
        spark, "customer_id long, segment_id long", (1, 3), (2, None), (3, 3)
    )
    rates = behaviour.hour_loyalty_rate(accounts, orders)
    assert_rows_equal(rates, [(None, 1, 1, 1.0), (7, 2, 1, 0.5)], ordered=True)


METRICS_SCHEMA = "customer_id long, r int, f long, m decimal(20,2)"


@pytest.mark.parametrize("n", [2, 7, 254])
def test_rfm_scores_match_pandas_quantile_bins(spark, n):
    rng = random.Random(n)
    metrics = pd.DataFrame(
        {
            "r": rng.sample(range(1, 900), n),
            "f": rng.choices([1, 1, 2, 9], k=n),
            "m": [cents / 100 for cents in rng.sample(range(9000), n)],
        }
    )
    r, f, m = (
        pd.qcut(values, 5, labels=False) + 1
        for values in (metrics.r, metrics.f.rank(method="first"), metrics.m)
    )
    scores = rfm.rfm_scores(table(spark, METRICS_SCHEMA, *metrics.itertuples()))
    expected = zip(metrics.index, 6 - r, f, m)
    assert_rows_equal(
        scores.select("customer_id", "r_score", "f_score", "m_score"), expected
    )


@pytest.mark.parametrize("frequency_scores", ["1", "1123455"])
def test_identical_customers_differ_only_in_frequency_score(spark, frequency_scores):
    tied_metrics = table(
        spark,
        METRICS_SCHEMA,
        *((n, 3, 2, "5.00") for n in range(len(frequency_scores))),
    )
    expected = [(n, f"5{score}1") for n, score in enumerate(frequency_scores)]
    assert_rows_equal(
        rfm.rfm_scores(tied_metrics).select("customer_id", "rfm_score"), expected
    )


def test_first_matching_segment_rule_takes_precedence(spark):
    expected = [
        (5, 5, "VIP"),
        (5, 4, "Champion"),
        (4, 1, "Recent/New"),
        (2, 4, "Loyal Customers"),
        (1, 4, "At Risk"),
        (2, 2, "Lost"),
        (5, 3, "Potential Loyalists"),
    ]
    scores = table(spark, "r_score int, f_score int", *(row[:2] for row in expected))
    assert_rows_equal(rfm.rfm_segments(scores), expected)


@pytest.mark.parametrize(
    "moments, after, before",
    [
        (["2024-02-01T10:00:00"], 8 + 16, 2 + 4),
        (["2024-02-01T00:00:00"], 4 + 8 + 16, 2),
        (["2024-02-01T10:00:00"] * 2, 2 * (8 + 16), 2 * (2 + 4)),
    ],
)
def test_exposure_windows_treat_order_date_as_midnight(spark, moments, after, before):
    days = ["01-02", "01-03", "02-01", "02-02", "03-02", "03-03"]
    purchases = table(
        spark,
        "customer_id long, order_date date, total_amount decimal(10,2)",
        *((1, f"2024-{day}", 2**n) for n, day in enumerate(days)),
    )
    exposure_rows = [(1, timestamp) for timestamp in moments]
    exposures = table(
        spark, "customer_id long, exposure_date timestamp_ntz", *exposure_rows
    )
    expected = [(1, *map(Decimal, (after, before, after - before)))]
    assert_rows_equal(campaigns.pre_post_exposure_lift(purchases, exposures), expected)


def test_frequent_item_sets_are_found_at_every_size(spark):
    rng = random.Random(5)
    transactions = [rng.choices(range(7, 16), k=rng.randint(1, 5)) for _ in range(94)]
    transactions += [[8, 9, 10, 11, 12, 13, 13]] * 6
    counts = Counter(
        subset
        for basket in transactions
        for size in range(2, 8)
        for subset in itertools.combinations(sorted(set(basket)), size)
    )
    rows = [
        (order_id, item)
        for order_id, basket in enumerate(transactions)
        for item in basket
    ]
    order_items = table(spark, "order_id long, menu_item_id long", *rows)
    actual = baskets.frequent_item_sets(
        spark.range(120).toDF("order_id"), order_items, min_support=0.06
    )
    expected = [
        (",".join(map(str, items)), len(items), n, n / 100)
        for items, n in counts.items()
        if n >= 6
    ]
    assert max(size for _, size, _, _ in expected) == 6
    assert_rows_equal(actual, expected)


def test_approx_rfm_edges_are_within_rank_error_bound(spark, source):
    _, metrics = run_duckdb_sql(get_query_sql("rfm_metrics"), source)
    edges = customers.approx_rfm_edges(spark, source).collect()
    assert len(edges) == (12 if metrics else 0)
    for metric, percentile, edge, n in edges:
        values = [float(row["rfm".index(metric) + 1]) for row in metrics]
        assert n == len(values)
        assert (
            sum(value < edge for value in values) <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            sum(value <= edge for value in values) >= (percentile / 100 - 0.001) * n - 1
        )


def test_approx_active_buyers_are_within_tolerance_for_every_grouping_set(
    spark, source
):
    sql = """-- uses: clean_orders
        SELECT store_location_id, date_trunc('month', order_date)::DATE AS month, count(*),
            count(DISTINCT customer_id)
        FROM clean_orders
        WHERE customer_id + store_location_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY CUBE (store_location_id, month) HAVING count(*) > 0"""
    exact_counts = {
        row[:2]: row[2:] for row in run_duckdb_sql(inline_dependencies(sql), source)[1]
    }
    estimates = {
        row[:2]: row[2:] for row in jobs.approx_active_buyers(spark, source).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for group, (order_count, buyer_count) in exact_counts.items():
        assert estimates[group] == (
            order_count,
            pytest.approx(buyer_count, rel=0.05, abs=2),
        )

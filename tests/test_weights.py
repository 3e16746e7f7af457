"""Test weighted means whose weights are easy to get wrong against hand-computed values.

Customer 1 has three orders, the first with two tea line items. Customer 2 has two orders and
customer 3 has one; each of their first orders has one tea line item.
"""

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import table
from tillmark.operators import baskets, campaigns, first_orders, variants


@pytest.fixture
def orders(spark):
    return table(
        spark,
        "order_id long, customer_id long, promo_id long, order_date date,"
        " total_amount decimal(10,2)",
        (1, 1, 7, "2024-01-01", "4.00"),
        (2, 1, 7, "2024-01-20", "6.00"),
        (3, 1, None, "2024-02-10", "20.00"),
        (4, 2, 7, "2024-01-05", "2.00"),
        (5, 2, None, "2024-03-01", "8.00"),
        (6, 3, None, "2024-01-09", "2.00"),
    )


@pytest.fixture
def lines(spark):
    rows = [
        (1, 1, 2),
        (1, 1, 2),
        (2, 2, 6),
        (3, 1, 2),
        (3, 2, 18),
        (4, 1, 2),
        (5, 2, 8),
        (6, 1, 2),
    ]
    return table(
        spark, "order_id long, menu_item_id long, line_total decimal(10,2)", *rows
    )


@pytest.fixture
def menu(spark):
    rows = [(1, "Green", "Tea"), (2, "Bun", "Bakery")]
    return table(spark, "menu_item_id long, item_name string, category string", *rows)


@pytest.fixture
def customers(spark):
    rows = [(1, 3, "2024-01-01"), (2, 3, "2023-11-06"), (3, 3, "2024-01-01")]
    return table(spark, "customer_id long, segment_id long, join_date date", *rows)


def test_first_item_retention_mean_weights_by_line_item_and_excludes_one_time_buyers(
    orders, lines, menu
):
    result = first_orders.first_item_retention(orders, lines, menu, min_customers=1)
    assert_rows_equal(result, [(1, "Green", "Tea", 3, (2 + 2 + 1) / 3)])


@pytest.mark.parametrize("days, loyal_lines", [(60, 4), (59, 3)])
def test_first_item_loyalty_divides_line_items_by_customer_count(
    customers, orders, lines, menu, days, loyal_lines
):
    result = first_orders.first_item_loyalty(
        customers, orders, lines, menu, days=days, min_customers=1
    )
    assert_rows_equal(result, [(1, "Green", "Tea", 3, loyal_lines, loyal_lines / 3)])


def test_first_category_value_weights_by_first_order_lines_times_basket_count(
    customers, orders, lines, menu
):
    # Customer weights (first-order line items * baskets) are 2 * 3, 1 * 2 and 1 * 1.
    expected = (
        "Tea",
        (2 * 30 + 10 + 2) / 9,
        (6 * 3 + 2 * 2 + 1) / 9,
        (6 * 30 + 2 * 10 + 2) / 9,
    )
    assert_rows_equal(
        first_orders.first_category_value(customers, orders, lines, menu), [expected]
    )


def test_promo_basket_value_weights_customers_by_basket_count(orders, lines):
    expected = [
        ("Promo", (4 + 6 + 2) / 3, (30 + 30 + 10) / 3, (3 + 3 + 2) / 3),
        ("NoPromo", (20 + 8 + 2) / 3, (30 + 10 + 2) / 3, (3 + 2 + 1) / 3),
    ]
    assert_rows_equal(baskets.promo_basket_value(orders, lines), expected)


def test_variant_retention_credits_each_assignment_with_orders_summed_across_campaigns(
    spark, orders
):
    assignments = table(
        spark,
        "customer_id long, campaign_id long, variant string, assignment_time timestamp_ntz",
        (1, 101, "A", "2024-01-06T23:00:00"),
        (1, 102, "A", "2024-01-07T00:00:00"),
        (3, 101, "A", "2024-01-01T00:00:00"),
        (2, 101, "B", "2024-01-01T00:00:00"),
    )
    # Customer 1 has two qualifying post-assignment orders in one campaign and one in the other.
    expected = [("A", 2, (3 + 3 + 0) / 3), ("B", 1, 1.0)]
    assert_rows_equal(variants.variant_retention(orders, assignments), expected)


def test_spillover_counts_an_order_once_per_prior_exposure(spark, orders, lines):
    exposures = table(
        spark,
        "customer_id long, campaign_id long, exposure_date timestamp_ntz",
        (1, 101, "2024-01-20T18:00:00"),
        (1, 101, "2024-02-01T09:00:00"),
        (3, 101, "2024-01-01T09:00:00"),
    )
    promoted_items = table(spark, "campaign_id long, menu_item_id long", (101, 1))
    expected = [(101, "Exposed", (6 + 2 * 18 + 0) / 2), (101, "NotExposed", 0.0)]
    assert_rows_equal(
        campaigns.spillover_revenue(orders, lines, exposures, promoted_items), expected
    )

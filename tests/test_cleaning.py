"""Tests for staging and cleaning rules on hand-written rows."""

from datetime import date
from decimal import Decimal

from tests.comparing import assert_rows_equal
from tests.made_up import table
from tillmark.functions.dates import parse_date, parse_time
from tillmark.operators import cleaning, staging
from tillmark.sources.raw import RAW_SCHEMAS


def make_purchases(spark, *ids_and_times, day="2024-01-05"):
    """Create anonymous orders that differ only in the given order IDs and times."""
    rows = [
        (order_id, None, 1, None, day, time, "card", None)
        for order_id, time in ids_and_times
    ]
    return table(spark, staging.ORDER_SCHEMA, *rows)


def test_parse_date_accepts_only_iso_and_us_formats(spark):
    valid_dates = ["2024-01-05", "2024-1-5", "01/05/2024", "1/5/2024", "  2024-01-05 "]
    invalid_dates = [
        *(
            "02/30/2024",
            "2023-02-29",
            "13/01/2024",
            "0000-01-01",
            "20240105",
            "2024-01",
            "1/5/24",
        ),
        *(
            "2024-01-05 09:00",
            "2024-01-05\n",
            "\t2024-01-05",
            "2024/01/05",
            "junk",
            "",
            None,
        ),
    ]
    df = table(spark, "text string", *zip(valid_dates + invalid_dates))
    expected = dict.fromkeys(valid_dates, date(2024, 1, 5)) | dict.fromkeys(
        invalid_dates
    )
    assert_rows_equal(df.select("text", parse_date("text")), expected.items())


def test_parse_time_pads_hours_and_rejects_invalid_times(spark):
    expected = [
        ("9:05:07", "09:05:07"),
        (" 23:59:59 ", "23:59:59"),
        ("0:00:00", "00:00:00"),
    ]
    expected += [
        (text, None)
        for text in ("24:00:00", "9:5:07", "09:60:00", "09:05", "09:05:07\n")
    ]
    df = table(spark, "text string, time string", *expected)
    assert_rows_equal(df.withColumn("time", parse_time("text")), expected)


def test_negative_totals_become_zero_and_null_stays_null(spark):
    rows = [
        (1, 1, 1, 1, "", "", "CHÈQUE ", total)
        for total in ("-4.50", "0.00", "2.10", None)
    ]
    staged = staging.stg_orders(table(spark, RAW_SCHEMAS["raw_orders"], *rows))
    totals = [Decimal("0.00"), Decimal("0.00"), Decimal("2.10"), None]
    expected = [("chèque ", total) for total in totals]
    assert_rows_equal(staged.select("payment_type_lower", "total_amount"), expected)


def test_duplicate_ids_are_dropped_or_deduplicated_to_earliest_row(spark):
    orders = make_purchases(
        spark,
        (1, "10:00:00"),
        (1, None),
        (1, "09:00:00"),
        (2, "11:00:00"),
        (None, "12:00:00"),
    )
    unique_orders = cleaning.drop_duplicated_keys(orders)
    earliest_orders = cleaning.dedupe_keep_earliest(orders)
    assert_rows_equal(unique_orders.select("order_id", "order_time"), [(2, "11:00:00")])
    assert_rows_equal(
        earliest_orders.select("order_id", "order_time"),
        [(1, "09:00:00"), (2, "11:00:00")],
    )


def test_drops_chained_double_submits(spark):
    orders = make_purchases(
        spark, (4, "09:00:00"), (3, "09:00:05"), (2, "09:00:09"), (1, "09:00:15")
    )
    assert_rows_equal(
        cleaning.drop_double_submits(orders).select("order_id"), [(4,), (1,)]
    )


def test_double_submits_require_date_and_time_and_do_not_wrap_at_midnight(spark):
    orders = make_purchases(
        spark, (1, "23:59:59"), (2, "00:00:01"), (3, "00:00:01"), (4, None), (5, None)
    ).union(make_purchases(spark, (6, "08:00:00"), (7, "08:00:00"), day=None))
    assert_rows_equal(
        cleaning.drop_double_submits(orders).select("order_id"), zip([1, 2, 4, 5, 6, 7])
    )


def test_only_spaces_are_trimmed_from_emails(spark):
    # Synthetic email addresses.
    emails = table(
        spark, "email string", [" A@x.test  "], ["b@x.test\t"], ["  "], ["nan"], [None]
    )
    cleaned = cleaning.clean_customer_emails(emails)
    assert_rows_equal(cleaned, zip(["A@x.test", "b@x.test\t", None, "nan", None]))
    assert_rows_equal(cleaning.clean_customer_emails(cleaned), cleaned)

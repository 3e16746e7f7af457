"""Tests that fault injection modifies the expected rows, regardless of input partitioning.

All faults are injected deliberately into synthetic data.
"""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_rows_equal, run_duckdb_sql
from tillmark.functions.text import title_case
from tillmark.operators import faults, sampling
from tillmark.plans import corruption
from tillmark.plans.warehouse import Warehouse
from tillmark.queries import faults as queries
from tillmark.queries.definitions import get_query_sql
from tillmark.sources.csv import read_seed_csv
from tillmark.sources.raw import RAW_SCHEMAS, read_raw


def assert_proportion(count: int, fraction: float, total: int) -> None:
    assert abs(count - fraction * total) <= 4 * math.sqrt(fraction * total) + 1


def collect_by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def change_case(text: str | None, style: str) -> str | None:
    return text and getattr(text, style)()


def test_title_case_capitalizes_each_letter_sequence(spark):
    texts = ["in-store SCREEN ", "TAP-TO-PAY", "CHÈQUE", " o'neil 2go", "", None]
    titles_df = made_up.table(spark, "text string", *zip(texts)).select(
        "text", title_case("text")
    )
    assert_rows_equal(titles_df, [(text, change_case(text, "title")) for text in texts])


def test_copy_index_is_contiguous_across_chunks(spark):
    df = made_up.table(spark, "value int", *[[1]] * 23, *[[None]] * 5, [2])
    expected = [
        (value, n)
        for value, copies in ((1, 23), (None, 5), (2, 1))
        for n in range(copies)
    ]
    assert_rows_equal(sampling.with_copy_index(df, chunk=5), expected)


@pytest.mark.parametrize("n, picked", [(0, 0), (5, 5), (43, 43), (80, 80), (99, 80)])
def test_exact_sample_can_select_subset_of_duplicates(spark, n, picked):
    df = made_up.table(spark, "value int", *[[1], [2], [-1], [None]] * 40)
    result = sampling.flag_exact_sample(
        df, "picked", n, F.col("value") > 0, ["value"], seed=1
    )
    assert (
        result.where("picked and value > 0").count()
        == result.where("picked").count()
        == picked
    )
    assert_rows_equal(result.drop("picked"), df)


def test_customer_faults(spark, source):
    before = collect_by_id(read_raw(spark, source, "raw_customers"))
    after = queries.inject_customer_faults(spark, source).collect()
    assert sorted(row.customerid for row in after) == sorted(before)
    assert_proportion(sum(row.email_nulled for row in after), 0.04, len(after))
    assert_proportion(sum(row.padded for row in after), 0.08, len(after))
    for row in after:
        key, segment, name, email, *rest = before[row.customerid]
        email = None if row.email_nulled else email
        if row.padded:
            name = None if name is None else f" {name}  "
            email = None if email is None else f"{email}   "
        assert row[:6] == (key, segment, name, email, *rest)


def test_order_faults(spark, source):
    before = collect_by_id(read_raw(spark, source, "raw_orders"))
    customers = collect_by_id(read_raw(spark, source, "raw_customers"))
    dates = {
        row[0]: row[4]
        for row in run_duckdb_sql(get_query_sql("clean_orders"), source)[1]
    }
    after = queries.inject_order_faults(spark, source).collect()
    assert sorted(row.orderid for row in after) == sorted(dates)
    assert sum(row.negated for row in after) == (5 if after else 0)
    assert sum(row.backdated for row in after) == (3 if after else 0)
    assert_proportion(
        sum(row.reformatted for row in after), 0.1, sum(map(bool, dates.values()))
    )
    for style in faults.CASE_STYLES:
        assert_proportion(
            sum(row.case_style == style for row in after), 1 / 3, len(after)
        )
    for row in after:
        raw = before[row.orderid]
        assert (row[:4], row.ordertime) == (raw[:4], raw.ordertime)
        assert row.paymenttype == change_case(raw.paymenttype, row.case_style)
        assert row.totalamount == (-raw.totalamount if row.negated else raw.totalamount)
        assert not row.negated or row.totalamount < 0
        if row.backdated:
            date_format = "%m/%d/%Y" if row.reformatted else "%Y-%m-%d"
            parsed = datetime.strptime(row.orderdate, date_format)
            assert 1 <= (customers[row.customerid].joindate - parsed.date()).days <= 9
        elif row.reformatted:
            assert row.orderdate == f"{dates[row.orderid]:%m/%d/%Y}"
        else:
            assert row.orderdate == raw.orderdate


def test_line_faults(spark, source):
    before = Counter(map(tuple, read_raw(spark, source, "raw_order_items").collect()))
    after = queries.inject_line_faults(spark, source).collect()
    assert sum(row.negated for row in after) == (5 if after else 0)
    assert [row.menuitemid for row in after if row.orphaned] == [99999] * (
        4 if after else 0
    )
    assert all(row.quantity < 0 for row in after if row.negated)
    restored = Counter(
        (*row[:3], -row.quantity if row.negated else row.quantity, *row[4:6])
        for row in after
    )
    missing_rows = list((before - restored).elements())
    assert (
        Counter((*row[:2], 99999, *row[3:]) for row in missing_rows)
        == restored - before
    )
    assert len(missing_rows) == sum(row.orphaned for row in after)
    assert all(row[2] is not None for row in missing_rows)


def test_channel_case(spark, source):
    before = read_raw(spark, source, "raw_exposures")
    channels = {key: row.channel for key, row in collect_by_id(before).items()}
    after = queries.inject_channel_case(spark, source)
    assert_rows_equal(after.drop("channel", "case_style"), before.drop("channel"))
    for row in after.collect():
        assert row.channel == change_case(channels[row.exposureid], row.case_style)


@pytest.mark.parametrize(
    "alone, together, flag",
    [
        (queries.inject_nulls, queries.inject_customer_faults, "email_nulled"),
        (queries.inject_whitespace, queries.inject_customer_faults, "padded"),
        (queries.inject_backdated_orders, queries.inject_order_faults, "backdated"),
        (queries.inject_mixed_dates, queries.inject_order_faults, "reformatted"),
        (queries.inject_random_case, queries.inject_order_faults, "paymenttype"),
        (queries.inject_negatives, queries.inject_order_faults, "totalamount"),
        (queries.inject_orphans, queries.inject_line_faults, "menuitemid"),
    ],
)
def test_fault_affects_same_rows_alone_or_combined(
    spark, spotless, alone, together, flag
):
    results = alone(spark, spotless), together(spark, spotless)
    assert_rows_equal(*(df.select(df.columns[0], flag) for df in results))


def test_duplicate_impressions_get_all_three_case_styles(spark):
    duplicates_df = made_up.table(
        spark, RAW_SCHEMAS["raw_exposures"], *[(1, 1, 1, "App", None)] * 900
    )
    counts = dict(
        faults.inject_channel_case(duplicates_df).groupBy("channel").count().collect()
    )
    for channel in ("app", "APP", "App"):
        assert_proportion(counts[channel], 1 / 3, 900)


def test_double_submits_log(spark, source):
    times = {
        row[0]: row[5]
        for row in run_duckdb_sql(get_query_sql("clean_orders"), source)[1]
        if row[5]
    }
    line_counts = dict(
        run_duckdb_sql(
            "SELECT orderid, count(*) FROM raw_order_items GROUP BY 1", source
        )[1]
    )
    [(max_order_id,)] = run_duckdb_sql(
        "SELECT coalesce(max(orderid), 0) FROM raw_orders", source
    )[1]
    duplicates = sorted(queries.inject_double_submits(spark, source).collect())
    assert_proportion(len(duplicates), 0.015, len(times))
    assert len({row.source_order_id for row in duplicates}) == len(duplicates)
    for id_offset, (new_id, source_id, delay, time, lines_copied) in enumerate(
        duplicates, 1
    ):
        expected_time = datetime.strptime(times[source_id], "%H:%M:%S") + timedelta(
            seconds=delay
        )
        assert 1 <= delay <= 5
        assert (new_id, time) == (max_order_id + id_offset, f"{expected_time:%H:%M:%S}")
        assert lines_copied == line_counts.get(source_id, 0)


def test_double_submit_across_midnight_preserves_date_and_line_ids(spark):
    order = (7, 1, 1, None, "1/5/2024", "23:59:59", "App", "2.00")
    duplicate_order = (9, *order[1:])
    orders = made_up.table(
        spark, RAW_SCHEMAS["raw_orders"], order, duplicate_order, duplicate_order
    )
    lines = made_up.table(
        spark, RAW_SCHEMAS["raw_order_items"], *[(7, 70, 1, 1, 2, 2)] * 2
    )
    result = faults.inject_double_submits(orders, lines, share=1.0)
    [(_, _, delay, _, _)] = result.copies.collect()
    expected = (10, 1, 1, None, "1/5/2024", f"00:00:0{delay - 1}", "App", 2, True)
    assert_rows_equal(result.orders.where("resubmitted"), [expected])
    assert_rows_equal(
        result.orders.where("not resubmitted").drop("resubmitted"), orders
    )
    assert_rows_equal(
        result.lines.select("orderid", "orderitemid"), [(7, 70), (10, 70)] * 2
    )


def test_faults_depend_on_seed_not_partitioning_or_row_order(spark, awkward):
    shuffled = Warehouse(spark, awkward)
    for name in corruption.CORRUPTED_TABLES:
        rows = shuffled[name]
        shuffled[name] = rows.repartition(5).sortWithinPartitions(F.hash(*rows.columns))
    first, second = map(corruption.plant_faults, (Warehouse(spark, awkward), shuffled))
    reseeded = corruption.plant_faults(Warehouse(spark, awkward), seed=7)
    for name in corruption.CORRUPTED_TABLES:
        rows = Counter(first[name].collect())
        assert rows == Counter(second[name].collect())
        assert rows != Counter(reseeded[name].collect())


@pytest.fixture(scope="module")
def spotless(tmp_path_factory) -> str:
    """Write fault-free tables, so any fault detected later must have been injected."""
    join_date = date(2023, 1, 1)
    tables = {
        "raw_customers": [
            (n, 1, "Name", f"{n}@example.test", join_date, 0) for n in range(300)
        ],
        "raw_orders": [
            (n, n % 300, 1, None, "2024-01-05", "09:00:00", "App", n + 1)
            for n in range(900)
        ],
        "raw_order_items": [(n // 2, n, 1, 1, 2, 2) for n in range(1800)],
        "raw_menu_items": [(1, "Tea", "Plain Tea", 2, 1, 1)],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("spotless"), tables)


def test_manifest_matches_output_files(spark, spotless, tmp_path):
    queries.inject_faults_with_manifest(spark, spotless, str(tmp_path), seed=1)
    manifest = queries.inject_faults_with_manifest(spark, spotless, str(tmp_path))
    fault_predicates = {
        "null_emails": "email is null",
        "padded_text": "name != 'Name'",
        "double_submits": "orderid >= 900",
        "negative_totals": "totalamount < 0",
        "backdated_orders": "orderdate like '%2022%'",
        "mixed_dates": "orderdate like '%/%'",
        "negative_quantities": "quantity < 0",
        "orphan_lines": "menuitemid != 1",
    }
    assert {row.fault for row in manifest.collect()} == fault_predicates.keys()
    for fault, name, affected_count in manifest.collect():
        output_df = read_seed_csv(
            spark, str(tmp_path / f"{name}.csv"), RAW_SCHEMAS[name]
        )
        assert output_df.where(fault_predicates[fault]).count() == affected_count > 0


def test_writes_nothing_when_input_is_missing(spark, tmp_path):
    for name in corruption.CORRUPTED_TABLES[:-1]:
        made_up.write_table(tmp_path / f"{name}.parquet", name, [])
    with pytest.raises(FileNotFoundError, match="raw_exposures"):
        corruption.inject_faults_with_manifest(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_audit_distinguishes_repaired_and_missed_faults(spark, spotless):
    manifest = collect_by_id(queries.fault_manifest(spark, spotless))
    repairable = ("negative_totals", "mixed_dates", "orphan_lines")
    expected = [
        (fault, name, n, *((n, 0, 0, 0) if fault in repairable else (0, 0, n, n)))
        for fault, name, n in manifest.values()
    ]
    assert_rows_equal(queries.fault_detection_audit(spark, spotless), expected)


def test_audit_counts_faults_flagged_by_standard_tests(spark, tmp_path):
    # The join dates are in the future, so orders backdated to just before them are future-dated.
    tables = {
        "raw_customers": [(n, 1, None, None, date(2030, 1, 1), 0) for n in range(4)],
        "raw_orders": [
            (n, n, 1, None, "2024-01-05", None, "App", None) for n in range(4)
        ],
    }
    audit = collect_by_id(
        queries.fault_detection_audit(spark, made_up.write_tables(tmp_path, tables))
    )
    assert audit["backdated_orders"][2:6] == (3, 0, 3, 0)


def test_audit_counts_reconcile_with_manifest(spark, source):
    audit = queries.fault_detection_audit(spark, source).collect()
    assert_rows_equal(
        [row[:3] for row in audit], queries.inject_faults_with_manifest(spark, source)
    )
    for row in audit:
        assert row.planted == row.repaired + row.flagged + row.missed
        assert row.caught_by_strict_tests <= row.missed

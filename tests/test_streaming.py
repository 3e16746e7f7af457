"""Test that incremental jobs match batch results regardless of arrival order, batching or failures."""

import itertools
import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillmark.queries.definitions import get_query_sql
from tillmark.sources import files
from tillmark.sources.raw import RAW_SCHEMAS, read_raw, read_raw_stream
from tillmark.streaming import (
    alerts,
    attribution,
    customer_totals,
    deliveries,
    promo_sales,
    staged_orders,
)
from tillmark.streaming.spans import MAX_SPANS, compute_covering_spans, in_any_span
from tillmark.streaming.tables import BatchTable

# Job name -> (stream starter, output reader, SQL for the expected result, input tables).
JOBS = {
    "totals": (
        customer_totals.stream_customer_totals,
        customer_totals.read_customer_totals,
        get_query_sql("buyer_totals"),
        ["raw_orders"],
    ),
    "sales": (
        promo_sales.stream_daily_promo_sales,
        promo_sales.read_daily_promo_sales,
        get_query_sql("daily_promo_sales"),
        ["raw_orders"],
    ),
    "alerts": (
        alerts.stream_double_submit_alerts,
        alerts.read_double_submit_alerts,
        get_query_sql("repeated_purchases"),
        ["raw_orders"],
    ),
    "spend": (
        attribution.stream_exposure_spend,
        attribution.read_exposure_spend,
        get_query_sql("exposure_spend"),
        ["raw_orders", "raw_exposures"],
    ),
}


def write_input_batch(
    base_dir: Path, table_name: str, part: int, parts: int, days_old: int = 0
) -> Path:
    """Write one random split of an edge-case table and return its directory."""
    rows = made_up.make_edge_case_tables(seed=1)[table_name]
    random.Random(parts).shuffle(rows)
    path = base_dir / f"part{part}" / f"{table_name}.parquet"
    made_up.write_table(path, table_name, rows[part::parts])
    os.utime(path, (time.time() - days_old * 86_400,) * 2)
    return path.parent


@pytest.fixture
def fail_commit(monkeypatch):
    """Return a function that fails the n-th commit from now, just before or after it takes effect."""

    def inject_failure(n: int, takes_effect: bool = False) -> None:
        original_touch = files.touch
        call_counter = itertools.count(1)

        def failing_touch(spark, path):
            should_fail = next(call_counter) == n
            if takes_effect or not should_fail:
                original_touch(spark, path)
            if should_fail:
                raise OSError("planned failure")

        monkeypatch.setattr(files, "touch", failing_touch)

    return inject_failure


@pytest.mark.parametrize("job", JOBS)
def test_stream_handles_restarts_and_late_arriving_files(
    spark, awkward, tmp_path, fail_commit, job
):
    start_stream, read_output, sql, table_names = JOBS[job]
    output = str(tmp_path / "output")

    def ingest_parts(*parts: int, days_old: int = 0) -> None:
        for name in table_names:
            for part in parts:
                write_input_batch(
                    tmp_path / name, name, part, parts=4, days_old=days_old
                )
        streams = [
            read_raw_stream(spark, str(tmp_path / name), name, 1)
            for name in table_names
        ]
        start_stream(*streams, output).awaitTermination()

    fail_commit(1, takes_effect=True)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        ingest_parts(3)
    fail_commit(2)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        ingest_parts(0, 2)
    ingest_parts(1, days_old=30)
    assert_matches_sql(read_output(spark, output), sql, awkward)


@pytest.mark.parametrize("job", JOBS)
def test_stream_without_input_produces_empty_table(spark, empty, tmp_path, job):
    start_stream, read_output, sql, table_names = JOBS[job]
    (tmp_path / "landing").mkdir()
    streams = [
        read_raw_stream(spark, str(tmp_path / "landing"), name) for name in table_names
    ]
    start_stream(*streams, str(tmp_path / "output")).awaitTermination()
    assert_matches_sql(read_output(spark, str(tmp_path / "output")), sql, empty)


def test_every_order_is_staged_or_quarantined_once(spark, awkward, tmp_path):
    output = str(tmp_path / "output")
    for part in range(3):
        write_input_batch(
            tmp_path / "landing", "raw_orders", part, parts=3, days_old=30 * part
        )
        order_stream = read_raw_stream(spark, str(tmp_path / "landing"), "raw_orders")
        staged_orders.stream_stage_orders(order_stream, output).awaitTermination()
    accepted = staged_orders.read_staged_orders(spark, output)
    rejected = staged_orders.read_quarantine(spark, output)
    all_orders = accepted.union(rejected.select(accepted.columns))
    assert_matches_sql(all_orders, get_query_sql("stg_orders"), awkward)
    assert accepted.where("order_id is null or order_date is null").isEmpty()
    for row in rejected.collect():
        assert row.reject_reason == ("no_id" if row.order_id is None else "bad_date")
        assert row.order_id is None or row.order_date is None
    assert "02/30/2024" in {row.raw_order_date for row in rejected.collect()}


def raw_orders(spark, *rows):
    """Build raw orders for customer 1 from (order ID, date, total) tuples."""
    full_rows = [
        (order_id, 1, 1, None, day, "09:00:00", "App", total)
        for order_id, day, total in rows
    ]
    return made_up.table(spark, RAW_SCHEMAS["raw_orders"], *full_rows)


def test_duplicated_order_is_retracted_from_last_order_date_and_spend(spark, tmp_path):
    def apply_and_read_totals(batch_id: int, *rows) -> list:
        customer_totals.apply_batch(raw_orders(spark, *rows), batch_id, str(tmp_path))
        totals = customer_totals.read_customer_totals(spark, str(tmp_path)).collect()
        return [
            (row.last_order.month, row.total_orders, row.total_spend) for row in totals
        ]

    assert apply_and_read_totals(0, (1, "2024-01-01", None), (2, "2024-02-01", 5)) == [
        (2, 2, 5)
    ]
    assert apply_and_read_totals(1, (2, "2024-03-01", 9)) == [(1, 1, None)]
    assert apply_and_read_totals(2, (2, "2024-03-01", 9), (1, "2024-01-01", None)) == []


def test_attribution_window_is_exactly_thirty_days_across_batches(spark, tmp_path):
    schema = attribution.events_table(spark, str(tmp_path)).schema
    exposure_prefix = [None, 1, *[None] * 6]

    def make_order(order_id: int, day: str) -> list:
        return [
            order_id,
            1,
            1,
            None,
            day,
            None,
            None,
            2**order_id,
            None,
            None,
            None,
            None,
        ]

    def apply_and_read_spend(batch_id: int, event: list) -> dict:
        attribution.apply_batch(
            made_up.table(spark, schema, event), batch_id, str(tmp_path)
        )
        rows = attribution.read_exposure_spend(spark, str(tmp_path)).collect()
        return {row.exposure_id: row.spend_after_ad for row in rows}

    assert apply_and_read_spend(0, make_order(0, "2024-02-01")) == {}
    assert apply_and_read_spend(
        1, [*exposure_prefix, 70, 9, "2024-02-01T00:00:00", None]
    ) == {70: 1}
    assert apply_and_read_spend(2, make_order(1, "2024-03-02")) == {70: 1 + 2}
    assert apply_and_read_spend(3, make_order(2, "2024-03-03")) == {70: 1 + 2}
    assert apply_and_read_spend(
        4, [*exposure_prefix, 71, 9, "2024-02-01T00:00:01", None]
    ) == {70: 1 + 2, 71: 2}


def make_events(spark, orders=(), exposures=()):
    """Build events from orders (ID, customer, date, total) and exposures (ID, customer, campaign, time)."""
    rows = [
        [n, customer, 1, None, day, None, None, total, *[None] * 4]
        for n, customer, day, total in orders
    ]
    rows += [
        [None, customer, *[None] * 6, n, campaign, ts, None]
        for n, customer, campaign, ts in exposures
    ]
    return made_up.table(spark, attribution.events_table(spark, "").schema, *rows)


def test_attribution_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    day = "2024-02-02"
    ts = "2024-02-01T08:00:00"
    output = str(tmp_path)
    orders = [(1, 1, day, 5), (2, 2, day, None), (3, None, day, 7), (4, 1, None, 9)]
    exposures = [(70, 1, None, ts), (71, 2, 9, ts), (72, None, 9, ts), (73, 1, 9, None)]
    batches = [
        make_events(spark),
        make_events(spark, 2 * orders, 2 * exposures),
        make_events(
            spark,
            [*orders, (1, 1, day, 6)],
            [*exposures, (74, 2, 9, ts), (75, 3, 9, ts)],
        ),
        make_events(spark),
    ]
    for batch_id, batch in enumerate(batches):
        attribution.apply_batch(batch, batch_id, output)
    upserted_rows = [(70, 1, None, 2, 11), (74, 2, 9, 1, None)]
    assert_rows_equal(
        attribution.spend_table(spark, output).read_batch(2), upserted_rows
    )
    assert_rows_equal(
        attribution.read_exposure_spend(spark, output),
        [*upserted_rows, (71, 2, 9, 1, None)],
    )


def test_attribution_scans_only_the_event_type_each_step_needs(
    spark, tmp_path, configure, rows_read
):
    configure({"parquet.page.row.count.limit": 100})
    output, count = str(tmp_path), 10_000
    order = (0, 0, "2024-02-02", 1)
    exposure = (0, 0, 9, "2024-02-02T00:00:00")
    ids = {
        name: F.col(name) + F.col("id")
        for name in ("order_id", "exposure_id", "customer_id")
    }
    history = (
        spark.range(count)
        .crossJoin(make_events(spark, [order], [exposure]))
        .withColumns(ids)
    )
    attribution.apply_batch(
        history.where("order_id is not null or id % 10 = 0"), 0, output
    )

    late_order = make_events(spark, [(count, 20, "2024-02-03", 2)])
    assert count < rows_read(attribution.apply_batch, late_order, 1, output) < 3 * count
    assert_rows_equal(
        attribution.spend_table(spark, output).read_batch(1), [(20, 20, 9, 2, 3)]
    )


def make_orders(spark, *rows):
    """Build same-day orders from (ID, customer, time) tuples, with null store, promotion and total."""
    full_rows = [
        (order_id, customer, None, None, "2024-01-05", order_time, None, None)
        for order_id, customer, order_time in rows
    ]
    return made_up.table(spark, RAW_SCHEMAS["raw_orders"], *full_rows)


def test_alert_window_is_exactly_five_seconds_across_hour_boundary(spark, tmp_path):
    def format_time(offset: int) -> str:
        return time.strftime("%H:%M:%S", time.gmtime(9 * 3600 + offset))

    cases = dict(enumerate(itertools.product(range(-12, 12), range(-6, 7))))
    first_batch = [(2 * n, n, format_time(offset)) for n, (offset, _) in cases.items()]
    second_batch = [
        (2 * n + 1, n, format_time(offset + gap)) for n, (offset, gap) in cases.items()
    ]
    for batch_id, rows in enumerate([first_batch, second_batch]):
        alerts.apply_batch(make_orders(spark, *rows), batch_id, str(tmp_path))
    in_order = [(2 * n + 1, 2 * n) for n, (_, gap) in cases.items() if 0 <= gap <= 5]
    out_of_order = [
        (2 * n, 2 * n + 1) for n, (_, gap) in cases.items() if -5 <= gap < 0
    ]
    assert_rows_equal(
        alerts.read_double_submit_alerts(spark, str(tmp_path)), in_order + out_of_order
    )


def test_alerts_handle_nulls_duplicate_ids_and_empty_batches(spark, tmp_path):
    pair = [(1, None, "09:01:00"), (2, None, "09:01:03")]
    unmatched = [
        (None, None, "09:01:01"),
        (3, None, None),
        (4, 1, "23:59:59"),
        (5, 1, "00:00:00"),
    ]
    resubmitted = [(1, None, "10:01:00"), (2, None, "10:01:01"), (1, None, "10:01:02")]
    for batch_id, rows in enumerate([[], 2 * pair + unmatched, pair + resubmitted, []]):
        alerts.apply_batch(make_orders(spark, *rows), batch_id, str(tmp_path))
    assert_rows_equal(
        alerts.read_double_submit_alerts(spark, str(tmp_path)), [(2, 1), (1, 2)]
    )


def test_alerts_scan_a_day_once_to_deduplicate_and_once_to_match(
    spark, tmp_path, rows_read
):
    output, count = str(tmp_path), 10_000
    history = spark.range(count).crossJoin(make_orders(spark, (0, 0, "09:01:00")))
    ids = {"orderid": F.col("id"), "customerid": F.col("id")}
    alerts.apply_batch(history.withColumns(ids), 0, output)

    double_submit = make_orders(spark, (count, 20, "09:01:02"))
    assert count < rows_read(alerts.apply_batch, double_submit, 1, output) < 3 * count
    assert_rows_equal(alerts.read_double_submit_alerts(spark, output), [(count, 20)])


def test_running_stream_ingests_new_files(spark, awkward, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    landing.mkdir()
    order_stream = read_raw_stream(spark, str(landing), "raw_orders")
    query = alerts.stream_double_submit_alerts(order_stream, output, every="1 second")
    try:
        for part in range(2):
            write_input_batch(tmp_path, "raw_orders", part, parts=2).rename(
                landing / f"part{part}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    actual = alerts.read_double_submit_alerts(spark, output)
    assert_matches_sql(actual, get_query_sql("repeated_purchases"), awkward)


def test_deliveries_merge_into_the_full_order_fact(
    spark, awkward, tmp_path, fail_commit
):
    output = str(tmp_path / "output")
    menu = read_raw(spark, awkward, "raw_menu_items")

    def merge(part: int) -> bool:
        orders, order_items = (
            read_raw(spark, str(write_input_batch(tmp_path, name, part, parts=3)), name)
            for name in ("raw_orders", "raw_order_items")
        )
        return deliveries.merge_order_delivery(
            output, f"day-{part}", orders, order_items, menu
        )

    assert merge(2)
    rows_before_failure = deliveries.read_order_fact(spark, output).collect()
    fail_commit(1)
    with pytest.raises(OSError, match="planned failure"):
        merge(0)
    assert_rows_equal(deliveries.read_order_fact(spark, output), rows_before_failure)
    assert [merge(part) for part in (1, 2, 0, 0)] == [True, False, True, False]
    assert_matches_sql(
        deliveries.read_order_fact(spark, output), get_query_sql("fct_orders"), awkward
    )


def test_merge_upserts_only_delivered_order_ids(spark, tmp_path):
    menu = made_up.table(spark, RAW_SCHEMAS["raw_menu_items"])
    order_items = made_up.table(spark, RAW_SCHEMAS["raw_order_items"])
    for delivery_id, order_ids in (("first", range(50)), ("second", [7, 50])):
        orders = raw_orders(spark, *((n, "2024-01-01", 1) for n in order_ids))
        deliveries.merge_order_delivery(
            str(tmp_path), delivery_id, orders, order_items, menu
        )
    upserted = deliveries.order_fact_table(spark, str(tmp_path)).read_batch("second")
    assert_rows_equal(upserted.select("order_id", "copies"), [(7, 2), (50, 1)])


def test_compaction_preserves_rows_and_batch_history(spark, tmp_path):
    schema = "id bigint, value string"
    large_id = 1 << 20
    batch_table = BatchTable(
        spark, str(tmp_path), schema, "id", ["id"], compact_after=2
    )
    batches = [[(1, "a"), (large_id, "a")], [(1, "b")], [(2, "c")], [(large_id, None)]]
    for batch_id, rows in [*enumerate(batches), (0, batches[0])]:
        batch_table.commit(made_up.table(spark, schema, *rows), batch_id)
    assert len(batch_table.superseded()) == 3
    assert_rows_equal(batch_table.read(), [(1, "b"), (2, "c"), (large_id, None)])
    assert_rows_equal(
        batch_table.read([(2, 2), (large_id, large_id)]), [(2, "c"), (large_id, None)]
    )
    assert_rows_equal(batch_table.read(before=2), [(1, "b"), (large_id, "a")])


def test_outlier_key_does_not_scan_intervening_history(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint", "id")
    batch_table.commit(spark.range(100_000), 0)
    batch = spark.range(99_000, 101_000).union(spark.range(7, 8))
    matched = batch_table.read_near(batch)
    assert_rows_equal(matched, zip([7, *range(99_000, 100_000)]))
    assert (
        "PushedFilters: [Or(" in matched._jdf.queryExecution().executedPlan().toString()
    )


def test_outlier_dates_get_separate_spans(spark):
    days = ["2023-01-05", "2024-06-26", "2024-06-27", "2024-06-28", "9999-12-31"]
    batch = made_up.table(spark, "day date", *zip(days)).select(
        F.unix_date("day").alias("number")
    )
    past, start, _, end, future = (row.number for row in batch.collect())
    assert compute_covering_spans(batch, "number") == [
        (past, past),
        (start, end),
        (future, future),
    ]


def test_sparse_keys_are_semi_joined_before_the_version_window(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint, batch int", "id", ["id"])
    for batch_id in range(2):
        batch_table.commit(
            spark.range(0, 20_000, batch_id + 1).withColumn("batch", F.lit(batch_id)),
            batch_id,
        )
    matched = batch_table.read_near(spark.range(0, 20_000, 125))
    assert_rows_equal(matched, [(n, 1 - n % 2) for n in range(0, 20_000, 125)])
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")


def test_spans_are_capped_and_cover_all_non_null_values(spark):
    values = [None, 0, 2**63 - 1, -(2**63), *((-3) ** power for power in range(39))]
    df = made_up.table(spark, "id bigint", *zip(values))
    spans = compute_covering_spans(df, "id")
    assert len(spans) == MAX_SPANS
    assert_rows_equal(df.where(in_any_span("id", spans)), df.dropna())


def test_commit_rejects_path_traversal_in_batch_id(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint", "id")
    with pytest.raises(ValueError, match="batch id"):
        batch_table.commit(spark.range(1), "../elsewhere")

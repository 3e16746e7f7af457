"""Test that the task count scales with input size while rows per task stay bounded."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_matches_sql, assert_rows_equal
from tillmark import queries
from tillmark.operators import checks, cleaning, menu
from tillmark.queries.definitions import get_query_sql
from tillmark.sources.scratch import checkpoint

QUERIES = queries.catalogue()
TASK_BYTES_KEY = "spark.tillmark.inputBytesPerTask"


@pytest.fixture
def wave(spark, configure) -> int:
    """Configure a small task size and return the row count that fills one task per core."""
    configure(
        {
            TASK_BYTES_KEY: 16_000,
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    return 5_000 * spark.sparkContext.defaultParallelism


def make_checkpointed_df(spark, num_rows: int, *exprs: str) -> DataFrame:
    return checkpoint(spark.range(num_rows).selectExpr(*exprs))


def iter_exchanges(plan) -> Iterator:
    if plan.nodeName() == "Exchange":
        yield plan
    for index in range(plan.children().size()):
        yield from iter_exchanges(plan.children().apply(index))


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest shuffle partition in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    shuffles = (
        exchange.execute().toJavaRDD().glom().collect()
        for exchange in iter_exchanges(plan)
    )
    return max(len(partition) for partitions in shuffles for partition in partitions)


@pytest.mark.parametrize(
    "operator", [cleaning.drop_duplicated_keys, checks.check_orders_deduped]
)
def test_deduplication_task_size_stays_bounded_as_order_count_grows(
    spark, wave, operator
):
    small_df, large_df = (
        operator(make_checkpointed_df(spark, n, "id order_id"))
        for n in (wave, 6 * wave)
    )
    assert max_rows_per_task(large_df) < 2 * max_rows_per_task(small_df)


def test_hot_and_null_keys_are_fully_counted_without_partition_skew(spark, wave):
    orders = make_checkpointed_df(
        spark,
        3 * wave,
        "case id % 3 when 0 then id when 1 then -1 end order_id",
        "id label",
    )
    duplicates = checks.check_orders_deduped(orders)
    unique_orders = cleaning.drop_duplicated_keys(orders)
    assert_rows_equal(duplicates, [(-1, wave), (None, wave)])
    assert_rows_equal(
        unique_orders, [(order_id, order_id) for order_id in range(0, 3 * wave, 3)]
    )
    assert (
        max(max_rows_per_task(duplicates), max_rows_per_task(unique_orders)) < wave / 2
    )


def build_stock_cover(spark, num_rows: int, store: str, order: str = "id") -> DataFrame:
    """Compute stock cover from `num_rows` each of inventory snapshots, orders and line items.

    Each snapshot has 7 units on hand. Each line item is one unit sold the day before the snapshot.
    """
    item_expr = "1L menu_item_id"
    date_expr = "date'2024-01-05'"
    snapshot_exprs = (
        f"{store} location_id",
        item_expr,
        f"{date_expr} + 1 snapshot_date",
        "7 on_hand_qty",
    )
    return menu.inventory_stock_cover(
        make_checkpointed_df(spark, num_rows, *snapshot_exprs),
        make_checkpointed_df(
            spark,
            num_rows,
            "id order_id",
            f"{store} store_location_id",
            f"{date_expr} order_date",
        ),
        make_checkpointed_df(
            spark, num_rows, f"{order} order_id", item_expr, "1.00 quantity"
        ),
    )


def test_stock_cover_task_size_stays_bounded_as_store_count_grows(
    spark, configure, wave
):
    configure({TASK_BYTES_KEY: 32_000})
    small_df, large_df = (
        build_stock_cover(spark, n, store="id") for n in (wave, 4 * wave)
    )
    assert max_rows_per_task(large_df) < 2 * max_rows_per_task(small_df)


@pytest.mark.parametrize("order", ["id", "id * (id % 2)"])
def test_hot_store_item_key_is_fully_summed_without_partition_skew(
    spark, configure, wave, order
):
    configure({TASK_BYTES_KEY: 4 * wave})
    stock_cover = build_stock_cover(spark, 4 * wave, store="id * (id % 2)", order=order)
    snapshot_counts = stock_cover.groupBy("on_hand_qty", "units_sold").count()
    assert_rows_equal(snapshot_counts, [(7, 2 * wave, 1), (7, 1, 2 * wave)])
    assert max_rows_per_task(stock_cover) < wave


@pytest.mark.parametrize(
    "name", ["check_orders_deduped", "fct_orders", "inventory_stock_cover"]
)
def test_results_match_reference_sql_with_many_small_tasks(
    spark, configure, source, name
):
    configure({TASK_BYTES_KEY: 4_000})
    assert_matches_sql(QUERIES[name](spark, source), get_query_sql(name), source)

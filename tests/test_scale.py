"""Tests for query plan properties that affect scalability on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillmark import queries
from tillmark.operators import campaigns, cleaning
from tillmark.operators.joins import hot_key_condition, salted_join, split_join
from tillmark.operators.ranking import with_position
from tillmark.queries.definitions import get_query_sql
from tillmark.streaming.alerts import matching_submissions

QUERIES = queries.catalogue()

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df: DataFrame, partition_col) -> float:
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary",
        "churn_recency",
        "segment_distribution",
        "welch_t_test",
        "pre_post_exposure_lift",
        "campaign_window_revenue",
        "spillover_revenue",
        "basket_cooccurrence",
        "quality_report",
    ],
)
def test_plans_avoid_cartesian_products_python_udfs_and_forced_broadcasts(
    spark, small, configure, name
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    plan = get_executed_plan(QUERIES[name](spark, small))
    assert not re.search("Cartesian|Broadcast|Python|InPandas|InArrow", plan)


def test_scans_prune_columns_and_push_down_filters(spark, small):
    plan = get_executed_plan(QUERIES["repeat_customer_share"](spark, small))
    assert "ReadSchema: struct<orderid:bigint,customerid:bigint,promoid:bigint>" in plan
    assert "PushedFilters: [IsNotNull(orderid)]" in plan


def test_fct_orders_shuffles_each_table_once_by_order_id(spark, small, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    plan = get_executed_plan(QUERIES["fct_orders"](spark, small))
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_ids_are_partially_deduplicated_before_shuffle(spark, small):
    map_side_plan = get_executed_plan(
        QUERIES["dedupe_keep_earliest"](spark, small)
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit .* Partial", map_side_plan)


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return skewed facts: half the rows have key 1, and some keys are null or unmatched."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id % 999, 5)) key"
    )


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(900).selectExpr("int(id) key", "id * 2 label")


def test_salted_join_distributes_hot_key_and_matches_plain_join(
    configure, facts, lookup
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    joined = salted_join(facts, lookup, ["key"], row_id="id")
    assert_rows_equal(joined, facts.join(lookup, "key"))
    assert largest_partition_fraction(joined, F.spark_partition_id()) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_split_join_distributes_duplicates_and_matches_plain_join(
    configure, facts, lookup, how
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    duplicates_df = facts.drop("id")
    joined = split_join(duplicates_df, lookup, "key", how)
    assert_rows_equal(joined, duplicates_df.join(lookup, "key", how))
    assert largest_partition_fraction(joined, F.spark_partition_id()) < 0.2


def test_detects_all_hot_keys_regardless_of_count(spark, configure):
    # Each of the 150 keys has more rows than an average shuffle partition.
    configure({"spark.sql.shuffle.partitions": 200})
    facts = spark.range(1_500_000).selectExpr("if(id % 7 = 0, id, id % 150) key")
    is_hot_key = hot_key_condition(facts.sample(fraction=0.01, seed=0), ["key"])
    assert_rows_equal(facts.where(is_hot_key).distinct(), zip(range(150)))


def test_large_uniform_groups_are_not_hot_keys(spark):
    lines = spark.range(30_000_000).selectExpr("id div 200 key")
    assert hot_key_condition(lines.sample(fraction=0.01, seed=0), ["key"]) is None


@pytest.mark.parametrize("merge_small_tasks", [False, True])
def test_pairs_for_one_purchase_key_are_distributed(
    spark, configure, merge_small_tasks
):
    configure(
        NO_BROADCAST_OR_COALESCE_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": merge_small_tasks}
    )
    submissions = spark.range(1000).selectExpr(
        "id order_id",
        "10 second",
        *(f"nullif(1, id + 2) {name}" for name in cleaning.PURCHASE_KEY),
    )
    pairs = matching_submissions(submissions, submissions)
    assert pairs.distinct().count() == 1000 * 999 // 2
    assert largest_partition_fraction(pairs, F.spark_partition_id()) < 0.3


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("lopsided"), made_up.make_skewed_tables()
    )


@pytest.mark.parametrize(
    "name",
    [
        "segment_category_mix",
        "segment_daypart_counts",
        "weather_category_share",
        "basket_cooccurrence",
        "first_item_retention",
        "first_item_loyalty",
        "first_category_value",
        "spillover_revenue",
        "check_order_after_join",
    ],
)
def test_queries_isolate_hot_keys_and_match_reference_sql(spark, lopsided, name):
    result = QUERIES[name](spark, lopsided)
    assert "xxhash64" in get_executed_plan(result)
    assert_matches_sql(result, get_query_sql(name), lopsided)


def test_with_position_distributes_skewed_group_and_sort_keys(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    df = spark.range(6_000).selectExpr(
        "id", "nullif(id % 9 = 0, true) g", "int(id % 5 = 0) v"
    )
    ranked = with_position(df, ["v", "id"], ["g"])
    expected = df.selectExpr(
        "*",
        "row_number() over (partition by g order by v, id)",
        "count(*) over (partition by g)",
    )
    assert_rows_equal(ranked, expected)
    checkpoint_df = spark.read.schema("id long").parquet(*ranked.inputFiles()).dropna()
    assert largest_partition_fraction(checkpoint_df, F.input_file_name()) < 0.25


def test_exposure_lift_avoids_join_explosion_on_skewed_customer(spark):
    n = 600_000
    date_expr = "date_add(date'2024-01-01', int(id % 2))"
    orders = spark.range(n).selectExpr(
        "1L customer_id", f"{date_expr} order_date", "1.00 total_amount"
    )
    exposures = orders.selectExpr(
        "customer_id", "timestamp_ntz'2024-01-01 08:00' exposure_date"
    )
    assert_rows_equal(
        campaigns.pre_post_exposure_lift(orders, exposures),
        [(1, n * n // 2, n * n // 2, 0)],
    )


def test_drop_double_submits_avoids_join_explosion_on_skewed_purchase_key(spark):
    orders = spark.range(600_000).selectExpr(
        "id order_id",
        *(f"1 {column}" for column in ("customer_id", "store_location_id", "promo_id")),
        "date'2024-01-01' order_date",
        "if(id % 2 = 0, '09:00:00', '10:00:00') order_time",
        "1.00 total_amount",
    )
    assert_rows_equal(
        cleaning.drop_double_submits(orders).select("order_id"), [[0], [1]]
    )

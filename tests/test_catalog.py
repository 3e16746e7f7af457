"""Tests for publishing catalog tables and their table and column descriptions."""

from decimal import Decimal

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal, run_duckdb_sql
from tillmark.plans import cataloguing
from tillmark.plans.warehouse import MARTS
from tillmark.queries import jobs
from tillmark.queries.definitions import get_query_sql
from tillmark.sources.catalog import Description
from tillmark.sources.scratch import scratch_namespace

DEFINITIONS = {
    "mart_campaign_lift": "promo_lift",
    "mart_ltv": "customer_ltv",
    "mart_rfm": "rfm_segments",
}


@pytest.fixture
def target(spark):
    return scratch_namespace(spark, "test")


def test_publish_overwrites_only_its_own_tables(spark, small, built, target):
    for name in ("mart_ltv", "neighbour"):
        target.publish(spark.range(3), name)
    report = cataloguing.publish_to_catalog(spark, built, target).collect()
    column_stats = {row[:2]: row[2:] for row in report}
    assert target.read("neighbour").count() == 3
    assert column_stats["mart_cohort_retention", "Month_0"][1] == 0
    for table, name in DEFINITIONS.items():
        assert_matches_sql(
            spark.table(f"{target.name}.{table}"), get_query_sql(name), small
        )
        columns, rows = run_duckdb_sql(get_query_sql(name), small)
        for (column, _), values in zip(columns, zip(*rows)):
            numbers = [
                value for value in values if isinstance(value, int | float | Decimal)
            ]
            total = float(sum(numbers)) if numbers and column != "customer_id" else None
            assert_rows_equal(
                [column_stats[table, column]], [(len(rows), values.count(None), total)]
            )


def test_publish_requires_built_warehouse(spark, small, target):
    with pytest.raises(FileNotFoundError, match="fct_orders"):
        cataloguing.publish_to_catalog(spark, small, target)


def test_descriptions_are_visible_in_sql_and_preserved_on_overwrite(spark, target):
    description = Description("The shop's \\ rows.", {"id": "A row's number."})
    target.publish(spark.range(3), "rows", description)
    assert (
        target.publish(spark.range(5).selectExpr("id", "1 extra"), "rows").count() == 5
    )
    assert target.describe("rows") == description
    metadata_rows = spark.sql(f"DESCRIBE EXTENDED {target.name}.rows").collect()
    assert {description.table, "A row's number."} <= {
        text for row in metadata_rows for text in row
    }
    with pytest.raises(ValueError, match="no columns missing"):
        target.publish(spark.range(1), "rows", Description(columns={"missing": "?"}))


def test_data_dictionary_covers_all_mart_columns(spark, source):
    expected = []
    for mart in MARTS:
        columns, rows = run_duckdb_sql(get_query_sql(mart), source)
        description = cataloguing.DESCRIPTIONS.get(mart, Description())
        for index, (name, data_type) in enumerate(columns):
            counts = len(rows), sum(row[index] is None for row in rows)
            comments = description.table, description.columns.get(name)
            expected.append((mart, name, data_type, *comments, *counts))
    assert_rows_equal(jobs.document_warehouse(spark, source), expected)

"""Tests that every query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from tests.comparing import assert_matches_sql
from tillmark import queries
from tillmark.queries.definitions import SQL_FOLDER, get_query_sql

QUERIES = queries.catalogue()

# Map each query to its SQL definition, which usually has the same name.
SQL_DEFINITION_NAMES = {
    name: name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()
} | {
    "build_star_schema": "mart_summary",
    "refresh_warehouse": "output_row_counts",
    "publish_promo_lift": "promo_lift",
    "publish_customer_ltv": "customer_ltv",
    "publish_rfm_segments": "rfm_segments",
}


@pytest.mark.parametrize("name", SQL_DEFINITION_NAMES)
def test_query_matches_sql_definition(spark, source, name):
    assert_matches_sql(
        QUERIES[name](spark, source), get_query_sql(SQL_DEFINITION_NAMES[name]), source
    )


@pytest.mark.parametrize(
    "name",
    [
        "publish_promo_lift",
        "quality_report",
        "seasonal_winback_audience",
        "segment_trial_rate",
        "weather_category_share",
        "variant_repeat_visits",
        "first_category_value",
        "drop_double_submits",
    ],
)
def test_query_on_materialized_marts_matches_sql_definition(spark, small, built, name):
    assert_matches_sql(
        QUERIES[name](spark, built), get_query_sql(SQL_DEFINITION_NAMES[name]), small
    )

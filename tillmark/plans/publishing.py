"""Publish dashboard tables and statistical results from the materialized marts."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import (
    audiences,
    cohorts,
    lifetime,
    migration,
    promotions,
    rfm,
    sketches,
)
from tillmark.plans.concurrency import run_concurrently
from tillmark.plans.warehouse import StoredWarehouse, Warehouse
from tillmark.sources.store import publish_mart, read_mart


class Publication(NamedTuple):
    """The function that computes a published table from the marts, and its file format."""

    compute: Callable[[Warehouse], DataFrame]
    format: str = "parquet"


def _cohort_retention(marts: Warehouse) -> DataFrame:
    return cohorts.cohort_retention_matrix(cohorts.cohort_activity(marts.fct_orders))


def _significance(marts: Warehouse) -> DataFrame:
    return promotions.significance_report(
        promotions.customer_grain_metrics(marts.fct_orders)
    )


def _customer_profile(marts: Warehouse) -> DataFrame:
    return audiences.customer_dashboard_profile(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )


PUBLICATIONS = {
    "mart_campaign_lift": Publication(
        lambda marts: promotions.promo_lift(marts.fct_orders)
    ),
    "mart_cohort_retention": Publication(_cohort_retention),
    "mart_ltv": Publication(lambda marts: lifetime.customer_ltv(marts.fct_orders)),
    "mart_rfm": Publication(lambda marts: rfm.segment_buyers(marts.fct_orders)),
    "mart_rfm_history": Publication(
        lambda marts: migration.segment_history(marts.fct_orders)
    ),
    "significance_testing_results": Publication(_significance, "csv"),
    "mart_customer_profile": Publication(_customer_profile),
    "mart_buyer_sketches": Publication(
        lambda marts: sketches.buyer_sketches(marts.clean_orders)
    ),
}


def publish_from(marts: Warehouse, output: str, name: str) -> DataFrame:
    """Overwrite one of the ``PUBLICATIONS`` in ``output`` and read it back."""
    compute, file_format = PUBLICATIONS[name]
    return publish_mart(compute(marts), output, name, file_format)


def publish(
    spark: SparkSession, warehouse_path: str, output: str, name: str
) -> DataFrame:
    """Publish one table from the marts in ``warehouse_path``. A missing mart raises an error."""
    return publish_from(StoredWarehouse(spark, warehouse_path), output, name)


def publish_assumption_checks(
    spark: SparkSession, warehouse_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write the promotion groups' distribution and normality report and Levene's test as CSV."""
    metrics = promotions.customer_grain_metrics(
        read_mart(spark, warehouse_path, "fct_orders")
    )
    ranked = promotions.rank_units(metrics)
    tests = {
        "assumption_report": promotions.shapiro_wilk,
        "levene_test": promotions.levene_test,
    }

    def publish_result(name: str) -> DataFrame:
        return publish_mart(tests[name](ranked), output, name, "csv")

    normality_df, levene_df = run_concurrently(
        spark, publish_result, list(tests)
    ).values()
    return normality_df, levene_df


def export_customers_csv(dim_customers: DataFrame, output: str) -> DataFrame:
    """Overwrite ``customers.csv`` in ``output`` and read it back.

    Strings round-trip unchanged, except that empty strings are read back as null.
    """
    return publish_mart(dim_customers, output, "customers", "csv")

"""Publish marts and dashboard tables to a catalog and build a data dictionary."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tillmark.plans.concurrency import run_concurrently
from tillmark.plans.publishing import PUBLICATIONS
from tillmark.plans.warehouse import MARTS, StoredWarehouse, Warehouse
from tillmark.sources.catalog import Description, Namespace

DASHBOARD_TABLES = (
    "mart_campaign_lift",
    "mart_cohort_retention",
    "mart_ltv",
    "mart_rfm",
)

# Default table and column descriptions for the marts.
DESCRIPTIONS = {
    "dim_customers": Description(
        "One row per customer, enriched with lifetime metrics.",
        {"customer_id": "Primary key for the customer."},
    ),
    "fct_orders": Description(
        "One row per transaction.",
        {
            "order_id": "Primary key for the order.",
            "customer_id": "Foreign key linking to the customer.",
        },
    ),
    "dim_menu_items": Description(
        "One row per menu item, enriched with seasonal flags.",
        {
            "menu_item_id": "Primary key for the menu item.",
            "category": "The product category group.",
        },
    ),
    "fct_experiment_assignments": Description(
        "One row per customer, per campaign assignment."
    ),
}


def publish_to_catalog(
    spark: SparkSession,
    warehouse: str,
    target: Namespace,
    tables: Sequence[str] = DASHBOARD_TABLES,
) -> DataFrame:
    """Compute ``tables`` from the marts in ``warehouse`` and overwrite them in ``target``.

    Other tables are unaffected, and a missing mart is an error. Returns control totals for each
    published column, read back from the catalog: row count, null count and, for measures, the sum.
    """
    marts = StoredWarehouse(spark, warehouse)

    def build_stats(table: str, column: StructField) -> Column:
        is_measure = isinstance(
            column.dataType, NumericType
        ) and not column.name.endswith("_id")
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            *_counts(column),
            (F.sum(column.name) if is_measure else F.lit(None))
            .cast("double")
            .alias("value_sum"),
        )

    def publish(table: str) -> DataFrame:
        df = target.publish(PUBLICATIONS[table].compute(marts), table)
        return _aggregate_per_column(
            df, [build_stats(table, column) for column in df.schema]
        )

    return reduce(DataFrame.union, run_concurrently(spark, publish, tables).values())


def document_warehouse(
    marts: Warehouse,
    target: Namespace,
    descriptions: Mapping[str, Description] = DESCRIPTIONS,
) -> DataFrame:
    """Publish all marts to a namespace with descriptions and return their ``data_dictionary``."""
    if unknown := set(descriptions) - set(MARTS):
        raise ValueError(f"no such marts: {', '.join(sorted(unknown))}")
    marts.compute_once("clean_orders")

    def publish(mart: str) -> None:
        target.publish(marts[mart], mart, descriptions.get(mart, Description()))

    run_concurrently(marts.spark, publish, MARTS)
    return data_dictionary(target)


def data_dictionary(namespace: Namespace, marts: Sequence[str] = MARTS) -> DataFrame:
    """Return each column's type, descriptions, row count and null count from the catalog."""

    def describe_mart(mart: str) -> DataFrame:
        df = namespace.read(mart)
        description = namespace.describe(mart)

        def describe_column(column: StructField) -> Column:
            metadata = {
                "mart": mart,
                "column_name": column.name,
                "data_type": column.dataType.simpleString(),
                "table_description": description.table,
                "column_description": description.columns.get(column.name),
            }
            fields = (
                F.lit(value).cast("string").alias(name)
                for name, value in metadata.items()
            )
            return F.struct(*fields, *_counts(column))

        return _aggregate_per_column(
            df, [describe_column(column) for column in df.schema]
        )

    return reduce(DataFrame.union, map(describe_mart, marts))


def _counts(column: StructField) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(column.name)).alias("null_count"),
    ]


def _aggregate_per_column(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute each column's struct of aggregates in one pass and return one row per column."""
    return df.agg(F.array(*aggregates).alias("columns")).select(F.inline("columns"))

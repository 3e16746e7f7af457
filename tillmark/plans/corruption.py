"""Generate a seeded, corrupted copy of the raw tables and a manifest of the injected faults."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.operators import faults
from tillmark.plans.concurrency import run_concurrently
from tillmark.plans.warehouse import Warehouse
from tillmark.sources.literals import literal_table
from tillmark.sources.raw import RAW_SCHEMAS, require_tables
from tillmark.sources.store import publish_mart

CORRUPTED_TABLES = ("raw_customers", "raw_orders", "raw_order_items", "raw_exposures")


class Fault(NamedTuple):
    """A fault type's target table and the column that flags the affected rows."""

    table: str
    flag: str


FAULTS = {
    "null_emails": Fault("raw_customers", "email_nulled"),
    "padded_text": Fault("raw_customers", "padded"),
    "double_submits": Fault("raw_orders", "resubmitted"),
    "negative_totals": Fault("raw_orders", "negated"),
    "backdated_orders": Fault("raw_orders", "backdated"),
    "mixed_dates": Fault("raw_orders", "reformatted"),
    "negative_quantities": Fault("raw_order_items", "negated"),
    "orphan_lines": Fault("raw_order_items", "orphaned"),
}


def plant_faults(raw: Warehouse, seed: int = faults.SEED) -> dict[str, DataFrame]:
    """Inject faults and return the four corrupted tables by name, including their flag columns."""
    customers = faults.inject_customer_faults(raw.raw_customers, seed)
    orders, lines, _ = faults.inject_double_submits(
        raw.raw_orders, raw.raw_order_items, seed=seed
    )
    return {
        "raw_customers": customers,
        "raw_orders": faults.inject_order_faults(orders, customers, seed),
        "raw_order_items": faults.inject_line_faults(lines, seed),
        "raw_exposures": faults.inject_channel_case(raw.raw_exposures, seed),
    }


def drop_fault_flags(df: DataFrame, table: str) -> DataFrame:
    """Select only the raw schema's columns from a corrupted table."""
    return df.select(StructType.fromDDL(RAW_SCHEMAS[table]).names)


def _fault_count_aggregates(table: str) -> list[Column]:
    """Build aggregate expressions that count a table's flagged rows for each fault type."""
    return [
        F.count_if(flag).alias(name)
        for name, (target, flag) in FAULTS.items()
        if target == table
    ]


def fault_manifest(corrupted: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows flagged for each fault type, as the expected counts for the data tests."""

    def count_faults(table: str) -> DataFrame:
        return (
            corrupted[table]
            .agg(*_fault_count_aggregates(table))
            .unpivot([], None, "fault", "rows_touched")
            .select("fault", F.lit(table).alias("table_name"), "rows_touched")
        )

    tables = dict.fromkeys(fault.table for fault in FAULTS.values())
    return reduce(DataFrame.unionByName, map(count_faults, tables))


def inject_faults_with_manifest(
    spark: SparkSession, source: str, output: str, seed: int = faults.SEED
) -> DataFrame:
    """Write the four corrupted tables and then their manifest as CSV, and return the manifest.

    Existing output is overwritten. Nothing is written if an input is missing. Fault counts are
    collected as observed metrics during the write, so the manifest needs no extra scan.
    """
    require_tables(spark, source, CORRUPTED_TABLES)
    corrupted = plant_faults(Warehouse(spark, source), seed)

    def write_table(table: str) -> dict[str, int]:
        observation = Observation()
        df = corrupted[table].observe(
            observation, F.count("*"), *_fault_count_aggregates(table)
        )
        publish_mart(drop_fault_flags(df, table), output, table, "csv")
        return observation.get

    counts = run_concurrently(spark, write_table, CORRUPTED_TABLES)
    entries = [
        (name, table, counts[table][name]) for name, (table, _) in FAULTS.items()
    ]
    manifest = literal_table(
        spark, entries, "fault string, table_name string, rows_touched bigint"
    )
    return publish_mart(manifest, output, "manifest", "csv")

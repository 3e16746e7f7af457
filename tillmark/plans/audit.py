"""Audit the cleaning steps and data tests by injecting faults and tracking their outcomes."""

import datetime
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import parse_date
from tillmark.operators.faults import SEED
from tillmark.plans.concurrency import run_concurrently
from tillmark.plans.corruption import FAULTS, plant_faults, drop_fault_flags
from tillmark.plans.quality import DataTest, standard_tests, strict_tests
from tillmark.plans.warehouse import Warehouse
from tillmark.sources.scratch import checkpoint

# Each raw table's downstream mart, and its join keys as a raw-to-mart column mapping.
_RAW_TO_MART = {
    "raw_customers": ("dim_customers", {"customerid": "customer_id"}),
    "raw_orders": ("fct_orders", {"orderid": "order_id"}),
    "raw_order_items": (
        "fct_order_items",
        {
            "orderid": "order_id",
            "orderitemid": "order_item_id",
            "menuitemid": "menu_item_id",
        },
    ),
}


class _FaultSignature(NamedTuple):
    """A fault's detection condition on a mart row and its ``raw`` row, and the affected columns."""

    is_present: Column
    columns: Sequence[str]


def _fault_signatures() -> dict[str, _FaultSignature]:
    def equals(column: str, raw_value: Column) -> Column:
        return F.col(column).eqNullSafe(raw_value)

    raw = F.col("raw")
    same_email = equals("email", raw["email"])
    same_name = equals("customer_name", raw["name"])
    same_date = equals("order_date", parse_date(raw["orderdate"]))
    return {
        "null_emails": _FaultSignature(same_email, ["email"]),
        "padded_text": _FaultSignature(
            same_name & same_email, ["customer_name", "email"]
        ),
        "double_submits": _FaultSignature(F.lit(True), ["order_id"]),
        "negative_totals": _FaultSignature(F.col("total_amount") < 0, ["total_amount"]),
        "backdated_orders": _FaultSignature(same_date, ["order_date"]),
        "mixed_dates": _FaultSignature(
            ~same_date | F.isnull("order_date"), ["order_date"]
        ),
        "negative_quantities": _FaultSignature(
            equals("quantity", raw["quantity"]), ["quantity"]
        ),
        "orphan_lines": _FaultSignature(F.lit(True), ["menu_item_id"]),
    }


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _with_violation_flag(
    df: DataFrame, key: Sequence[str], test: DataTest, column: str
) -> DataFrame:
    """Add a boolean ``column`` marking rows whose key or value appears in the test's violations."""
    violations = test.violations
    join_keys = [name for name in key if name in violations.columns]
    violation_counts = violations.groupBy(*join_keys).agg(F.count("*").alias(column))
    return df.join(violation_counts, join_keys, "left").withColumn(
        column, F.isnotnull(column)
    )


def _count_fault_outcomes(
    table: str,
    corrupted: DataFrame,
    rebuilt: Warehouse,
    suites: dict[str, list[DataTest]],
) -> DataFrame:
    """Count rows by outcome for each fault injected into a table."""
    mart, key_mapping = _RAW_TO_MART[table]
    key = list(key_mapping.values())
    signatures = {
        name: sig
        for name, sig in _fault_signatures().items()
        if FAULTS[name].table == table
    }
    is_injected = _any(F.col(FAULTS[name].flag) for name in signatures)
    injected = checkpoint(
        corrupted.where(is_injected)
        .select(*key_mapping, F.struct("*"))
        .toDF(*key, "raw")
    )

    mart_matches = (
        injected.join(rebuilt[mart], key)
        .groupBy(*injected.columns)
        .agg(
            *(F.bool_or(sig.is_present).alias(name) for name, sig in signatures.items())
        )
    )
    traced = injected.join(mart_matches, injected.columns, "left").fillna(False)

    affected_columns = {column for sig in signatures.values() for column in sig.columns}
    test_flags = defaultdict(list)
    for suite, tests in suites.items():
        for index, test in enumerate(tests):
            if test.model == mart and test.column in affected_columns:
                traced = _with_violation_flag(traced, key, test, f"{suite}_{index}")
                test_flags[suite, test.column].append(F.col(f"{suite}_{index}"))

    def count_outcomes(name: str) -> Column:
        sampled = F.col("raw")[FAULTS[name].flag]
        unrepaired = F.col(name)
        flagged, strict_flagged = (
            _any(
                flag
                for column in signatures[name].columns
                for flag in test_flags[suite, column]
            )
            for suite in ("standard", "strict")
        )
        missed = sampled & unrepaired & ~flagged
        return F.struct(
            F.lit(name).alias("fault"),
            F.lit(table).alias("table_name"),
            F.count_if(sampled).alias("planted"),
            F.count_if(sampled & ~unrepaired).alias("repaired"),
            F.count_if(sampled & unrepaired & flagged).alias("flagged"),
            F.count_if(missed).alias("missed"),
            F.count_if(missed & strict_flagged).alias("caught_by_strict_tests"),
        )

    return traced.agg(F.array(*map(count_outcomes, signatures)).alias("faults")).select(
        F.inline("faults")
    )


def _to_order_level_test(test: DataTest, orders: DataFrame) -> DataTest:
    """Map a ``dim_customers.last_order`` test to the matching orders; pass other tests through."""
    if (test.model, test.column) != ("dim_customers", "last_order"):
        return test
    violation_keys = test.violations.select(
        "customer_id", F.col("last_order").alias("order_date")
    )
    violating_orders = orders.join(violation_keys, violation_keys.columns, "left_semi")
    return DataTest(
        "fct_orders", "order_date", test.check, violating_orders, F.lit(True)
    )


def fault_detection_audit(
    spark: SparkSession,
    source: str,
    seed: int = SEED,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Inject faults, rebuild and test the warehouse, and classify every corrupted row.

    A row is ``repaired`` when cleaning corrected or removed it. One that reached its mart is
    ``flagged`` when a standard test of the affected column reports it, and otherwise ``missed``;
    the three add up to ``planted``. ``caught_by_strict_tests`` counts the missed rows that the
    strict tests would report.
    """
    injected = plant_faults(Warehouse(spark, source), seed)
    corrupted = run_concurrently(
        spark, lambda table: checkpoint(injected[table]), list(_RAW_TO_MART)
    )

    rebuilt = Warehouse(spark, source)
    for table, df in (injected | corrupted).items():
        rebuilt[table] = drop_fault_flags(df, table)
    rebuilt.compute_once("clean_orders")
    orders = rebuilt.clean_orders
    standard = [
        _to_order_level_test(test, orders) for test in standard_tests(rebuilt, run_date)
    ]
    suites = {"standard": standard, "strict": strict_tests(rebuilt)}

    outcomes = [
        _count_fault_outcomes(table, df, rebuilt, suites)
        for table, df in corrupted.items()
    ]
    return reduce(DataFrame.unionByName, outcomes)

"""Data quality tests for the warehouse, and fault counts before and after cleaning."""

import datetime
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import parse_date
from tillmark.functions.numbers import null_to_zero
from tillmark.operators import checks
from tillmark.operators.cleaning import drop_double_submits
from tillmark.plans.warehouse import Warehouse
from tillmark.vocabulary import MENU_CATEGORIES

PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "fct_orders": "order_id",
    "dim_menu_items": "menu_item_id",
}

# (child model, foreign key column, parent model)
FOREIGN_KEYS = (
    ("fct_orders", "customer_id", "dim_customers"),
    ("fct_experiment_assignments", "customer_id", "dim_customers"),
    ("fct_experiment_assignments", "campaign_id", "dim_campaigns"),
)


@dataclass(frozen=True)
class DataTest:
    """A named check on a model's column, defined by a predicate that matches violations.

    ``is_violation`` is evaluated on each of the ``rows`` or, if ``by_value`` is set, on each
    distinct value and its ``n_records``. With a ``parent``, ``is_known`` flags the values found in
    the parent table, and a violating value counts once for each of its rows.
    """

    model: str
    column: str
    check: str
    rows: DataFrame
    is_violation: Column
    by_value: bool = False
    parent: DataFrame | None = None

    @property
    def violations(self) -> DataFrame:
        """The rows or values that fail the test."""
        df = (
            _aggregate_by_value(self.rows, self.column, self.parent)
            if self.by_value
            else self.rows
        )
        return df.where(self.is_violation)


def _aggregate_by_value(
    df: DataFrame, column: str, parent: DataFrame | None, *aggs: Column
) -> DataFrame:
    """Aggregate by ``column`` before joining to ``parent``, so a hot key is looked up only once."""
    value_counts = df.groupBy(column).agg(F.count("*").alias("n_records"), *aggs)
    if parent is None:
        return value_counts
    parent_keys = parent.select(column, F.lit(True).alias("is_known")).distinct()
    return value_counts.join(parent_keys, column, "left")


def _make_test(
    warehouse: Warehouse,
    model: str,
    column: str,
    check: str,
    is_violation: Column,
    **options,
) -> DataTest:
    return DataTest(model, column, check, warehouse[model], is_violation, **options)


def _not_null_test(warehouse: Warehouse, model: str, column: str) -> DataTest:
    return _make_test(warehouse, model, column, "not_null", F.isnull(column))


def _relationship_test(
    warehouse: Warehouse, model: str, column: str, parent: str
) -> DataTest:
    parent_df = warehouse[parent]
    is_orphan = F.isnotnull(column) & F.isnull("is_known")
    return _make_test(
        warehouse,
        model,
        column,
        "relationships",
        is_orphan,
        by_value=True,
        parent=parent_df,
    )


def standard_tests(
    warehouse: Warehouse, run_date: datetime.date | None = None
) -> list[DataTest]:
    """Return the 16 standard tests. No order may be dated after ``run_date`` (default: today)."""
    is_duplicate = F.col("n_records") > 1
    is_invalid_category = ~F.col("category").isin(*MENU_CATEGORIES)
    has_invalid_dates = checks.has_invalid_order_dates(run_date)
    tests = [
        _make_test(
            warehouse,
            "dim_menu_items",
            "category",
            "accepted_values",
            is_invalid_category,
            by_value=True,
        ),
        _make_test(
            warehouse, "dim_customers", "last_order", "order_dates", has_invalid_dates
        ),
        _make_test(
            warehouse, "fct_orders", "order_id", "deduped", is_duplicate, by_value=True
        ),
        _make_test(
            warehouse,
            "fct_orders",
            "total_amount",
            "non_negative",
            F.col("total_amount") < 0,
        ),
    ]
    for model, key in PRIMARY_KEYS.items():
        is_duplicate_key = is_duplicate & F.isnotnull(key)
        tests.append(
            _make_test(warehouse, model, key, "unique", is_duplicate_key, by_value=True)
        )
        tests.append(_not_null_test(warehouse, model, key))
    for model, column, parent in FOREIGN_KEYS:
        tests.append(_not_null_test(warehouse, model, column))
        tests.append(_relationship_test(warehouse, model, column, parent))
    return tests


def strict_tests(warehouse: Warehouse) -> list[DataTest]:
    """Return additional tests for faults that cleaning and the standard tests both miss."""
    orders = warehouse.fct_orders
    resubmitted = orders.join(drop_double_submits(orders), "order_id", "left_anti")
    orders_before_signup = checks.check_order_after_join(
        orders, warehouse.dim_customers
    )
    return [
        _not_null_test(warehouse, "dim_customers", "email"),
        *(
            _make_test(
                warehouse, "dim_customers", column, "trimmed", _is_padded(column)
            )
            for column in ("customer_name", "email")
        ),
        DataTest(
            "fct_orders", "order_id", "no_double_submits", resubmitted, F.lit(True)
        ),
        _not_null_test(warehouse, "fct_orders", "order_date"),
        DataTest(
            "fct_orders", "order_date", "after_join", orders_before_signup, F.lit(True)
        ),
        _make_test(
            warehouse,
            "fct_order_items",
            "quantity",
            "non_negative",
            F.col("quantity") < 0,
        ),
        _relationship_test(
            warehouse, "fct_order_items", "menu_item_id", "dim_menu_items"
        ),
    ]


def quality_report(tests: Sequence[DataTest]) -> DataFrame:
    """Run all tests and return one row per test with its violation count and pass/fail status.

    By-value tests on the same column share one aggregation, and a model's row-level tests are
    merged into one of its aggregations. A model is thus scanned once per column tested by value.
    """
    group_col_by_df = {
        id(test.rows): test.column for test in reversed(tests) if test.by_value
    }
    tests_by_scan = defaultdict(list)
    for test in tests:
        group_col = test.column if test.by_value else group_col_by_df.get(id(test.rows))
        tests_by_scan[id(test.rows), group_col].append(test)
    results = [
        _count_violations(batch, column) for (_, column), batch in tests_by_scan.items()
    ]
    return reduce(DataFrame.union, results).withColumn(
        "passed", F.col("violations") == 0
    )


def _count_violations(tests: Sequence[DataTest], group_col: str | None) -> DataFrame:
    """Count violations for several tests on the same DataFrame in a single scan."""
    partial_counts, results = [], []
    for index, test in enumerate(tests):
        weight = 1 if test.parent is None else F.col("n_records")
        count = F.sum(F.when(test.is_violation, weight))
        if group_col and not test.by_value:
            partial_counts.append(count.alias(f"tally_{index}"))
            count = F.sum(f"tally_{index}")
        labels = {
            "model": test.model,
            "column_name": test.column,
            "check_name": test.check,
        }
        label_cols = (F.lit(label).alias(name) for name, label in labels.items())
        results.append(F.struct(*label_cols, null_to_zero(count).alias("violations")))
    df = tests[0].rows
    if group_col:
        parent = next((test.parent for test in tests if test.parent is not None), None)
        df = _aggregate_by_value(df, group_col, parent, *partial_counts)
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _is_padded(column: str) -> Column:
    return F.col(column) != F.trim(column)


def _is_miscased(column: str) -> Column:
    return F.col(column) != F.lower(column)


def _count_faults(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    exposures: DataFrame,
    menu: DataFrame,
) -> DataFrame:
    """Count the affected rows for each fault type, as columns ``fault`` and ``rows``."""
    customer_days = orders.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("total_amount") < 0).alias("negative"),
        F.count_if(_is_miscased("payment_type")).alias("miscased"),
    )
    orders_before_signup = F.when(
        F.col("order_date") < F.col("join_date"), F.col("orders")
    )
    menu_keys = menu.select("menu_item_id", F.lit(True).alias("on_menu"))
    counts = [
        checks.check_unique(orders, "order_id").agg(
            F.sum("n_records").alias("repeated_order_id")
        ),
        customer_days.join(customers, "customer_id", "left").agg(
            F.sum("negative").alias("negative_total"),
            F.sum("miscased").alias("payment_case"),
            F.sum(orders_before_signup).alias("order_before_join"),
        ),
        lines.join(menu_keys, "menu_item_id", "left").agg(
            F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
            F.count_if(F.isnull("on_menu")).alias("orphan_line"),
        ),
        customers.agg(
            F.count_if(F.isnull("email")).alias("null_email"),
            F.count_if(_is_padded("email")).alias("padded_email"),
        ),
        exposures.agg(F.count_if(_is_miscased("channel")).alias("channel_case")),
    ]
    return reduce(
        DataFrame.union, (df.unpivot([], None, "fault", "rows") for df in counts)
    )


def quality_before_after(warehouse: Warehouse) -> DataFrame:
    """Count nine fault types in the raw tables and in the marts, to show what cleaning fixes."""
    raw_orders = warehouse.raw_orders.select(
        F.col("orderid").alias("order_id"),
        F.col("customerid").alias("customer_id"),
        parse_date("orderdate").alias("order_date"),
        F.col("paymenttype").alias("payment_type"),
        F.col("totalamount").alias("total_amount"),
    )
    before = _count_faults(
        raw_orders,
        warehouse.stg_order_items,
        warehouse.stg_customers,
        warehouse.raw_exposures,
        warehouse.stg_menu_items,
    )
    after = _count_faults(
        warehouse.clean_orders.withColumnRenamed("payment_type_lower", "payment_type"),
        warehouse.fct_order_items,
        warehouse.dim_customers,
        warehouse.fct_campaign_exposures,
        warehouse.dim_menu_items,
    )
    comparison = before.toDF("fault", "raw_rows").join(
        after.toDF("fault", "mart_rows"), "fault"
    )
    return comparison.fillna(0)

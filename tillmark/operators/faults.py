"""Seeded fault injection for raw tables, used to test cleaning and data quality checks at scale.

Each operator adds a column that flags the sampled rows. Sampling depends only on the seed and
each row's ``key``, never on row order or partitioning.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import format_time, parse_date, parse_time, second_of_day
from tillmark.functions.draws import between, is_sampled, seeded_hash
from tillmark.functions.numbers import null_to_zero
from tillmark.functions.text import title_case
from tillmark.operators.cleaning import DOUBLE_SUBMIT_SECONDS, drop_duplicated_keys
from tillmark.operators.joins import salted_join, split_join
from tillmark.operators.ranking import with_position
from tillmark.operators.sampling import (
    COPY_INDEX_COLUMN,
    SampleSpec,
    with_copy_index,
    flag_exact_samples,
)
from tillmark.sources.scratch import checkpoint

SEED = 42
UNKNOWN_ITEM_ID = 99999
CASE_STYLES = {"lower": F.lower, "upper": F.upper, "title": title_case}

CUSTOMER_KEY = ("customerid",)
ORDER_KEY = ("orderid",)
LINE_KEY = ("orderid", "orderitemid")

# Candidates tried per backdated order before falling back to a full join of orders to customers.
_SHORTLIST_SIZE = 100


def _update_flagged_rows(
    rows: DataFrame, flag_column: str, changes: dict[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {
            name: F.when(F.col(flag_column), value).otherwise(F.col(name))
            for name, value in changes.items()
        }
    )


def inject_nulls(
    rows: DataFrame,
    column: str,
    key: Sequence[str],
    share: float = 0.04,
    seed: int = SEED,
) -> DataFrame:
    """Set a column to null in a fraction of the rows, flagged ``<column>_nulled``."""
    flag_column = f"{column}_nulled"
    flagged = rows.withColumn(
        flag_column, is_sampled(seeded_hash(seed, flag_column, key), share)
    )
    return _update_flagged_rows(flagged, flag_column, {column: F.lit(None)})


def inject_whitespace(
    customers: DataFrame, share: float = 0.08, seed: int = SEED
) -> DataFrame:
    """Pad the name and email of a fraction of the customers with spaces, flagged ``padded``."""
    flagged = customers.withColumn(
        "padded", is_sampled(seeded_hash(seed, "padded", CUSTOMER_KEY), share)
    )
    padded_columns = {
        "name": F.concat(F.lit(" "), "name", F.lit("  ")),
        "email": F.concat("email", F.lit("   ")),
    }
    return _update_flagged_rows(flagged, "padded", padded_columns)


class _Mutation(NamedTuple):
    """A replacement value for one column in a sample of rows."""

    pick: SampleSpec
    column: str
    value: Column


def _negation_mutation(
    column: str, n: int = 5, among: Column | bool = True
) -> _Mutation:
    return _Mutation(
        SampleSpec("negated", n, (F.col(column) > 0) & among), column, -F.col(column)
    )


def _orphan_mutation(
    column: str, n: int = 4, value: int = UNKNOWN_ITEM_ID
) -> _Mutation:
    return _Mutation(
        SampleSpec("orphaned", n, F.col(column) != value), column, F.lit(value)
    )


def _apply_mutations(
    rows: DataFrame, changes: Sequence[_Mutation], key: Sequence[str], seed: int
) -> DataFrame:
    rows = flag_exact_samples(rows, [mutation.pick for mutation in changes], key, seed)
    for sample_spec, column, value in changes:
        rows = _update_flagged_rows(rows, sample_spec.flag, {column: value})
    return rows


def inject_negatives(
    rows: DataFrame, column: str, key: Sequence[str], n: int = 5, seed: int = SEED
) -> DataFrame:
    """Negate exactly ``n`` positive values, flagged ``negated``."""
    return _apply_mutations(rows, [_negation_mutation(column, n)], key, seed)


def inject_orphans(
    rows: DataFrame,
    column: str,
    key: Sequence[str],
    n: int = 4,
    value: int = UNKNOWN_ITEM_ID,
    seed: int = SEED,
) -> DataFrame:
    """Set exactly ``n`` foreign keys to a nonexistent ``value``, flagged ``orphaned``."""
    return _apply_mutations(rows, [_orphan_mutation(column, n, value)], key, seed)


def inject_backdated_orders(
    orders: DataFrame,
    customers: DataFrame,
    n: int = 3,
    seed: int = SEED,
    among: Column | bool = True,
) -> DataFrame:
    """Backdate exactly ``n`` orders to 1-9 days before the customer joined, flagged ``backdated``.

    Orders matching the ``among`` condition must have ids that are unique across the whole table.
    """
    join_dates = customers.select("customerid", "joindate").dropna()
    backdated_date = F.date_sub(
        "joindate", between(seeded_hash(seed, "days_early", ORDER_KEY), 1, 9)
    )
    sort_keys = (seeded_hash(seed, "backdated", ORDER_KEY), "orderid")

    def take_sample(joined: DataFrame) -> DataFrame:
        top_n = joined.orderBy(*sort_keys).limit(n)
        return checkpoint(
            top_n.select("orderid", backdated_date.cast("string").alias("_too_early"))
        )

    eligible = orders.where(F.lit(among))
    candidates = eligible.orderBy(*sort_keys).limit(n * _SHORTLIST_SIZE)
    sampled = take_sample(candidates.join(join_dates, "customerid"))
    if sampled.count() < n:
        sampled = take_sample(
            salted_join(eligible, join_dates, ["customerid"], row_id="orderid")
        )
    flagged = orders.join(sampled, "orderid", "left").withColumn(
        "backdated", F.col("_too_early").isNotNull()
    )
    return _update_flagged_rows(
        flagged, "backdated", {"orderdate": F.col("_too_early")}
    ).drop("_too_early")


def inject_mixed_dates(
    rows: DataFrame,
    column: str,
    key: Sequence[str],
    share: float = 0.1,
    seed: int = SEED,
    among: Column | bool = True,
) -> DataFrame:
    """Reformat a fraction of the parseable dates as ``MM/dd/yyyy``, flagged ``reformatted``."""
    date = parse_date(column)
    should_reformat = (
        is_sampled(seeded_hash(seed, "reformatted", key), share)
        & among
        & date.isNotNull()
    )
    flagged = rows.withColumn("reformatted", should_reformat)
    return _update_flagged_rows(
        flagged, "reformatted", {column: F.date_format(date, "MM/dd/yyyy")}
    )


def inject_random_case(
    rows: DataFrame,
    column: str,
    key: Sequence[str],
    seed: int = SEED,
    among: Column | bool = True,
) -> DataFrame:
    """Apply lower, upper or title case with equal probability, recorded in ``case_style``."""
    style_index = between(seeded_hash(seed, "case_style", key), 1, len(CASE_STYLES))
    case_style = F.when(
        F.lit(among), F.element_at(F.lit(list(CASE_STYLES)), style_index)
    )
    converted_values = [
        F.when(F.col("case_style") == style, convert_case(column))
        for style, convert_case in CASE_STYLES.items()
    ]
    return rows.withColumn("case_style", case_style).withColumn(
        column, F.coalesce(*converted_values, column)
    )


class DoubleSubmits(NamedTuple):
    """All ``orders`` and ``lines``, with duplicates flagged ``resubmitted`` and logged in ``copies``."""

    orders: DataFrame
    lines: DataFrame
    copies: DataFrame


def inject_double_submits(
    orders: DataFrame, lines: DataFrame, share: float = 0.015, seed: int = SEED
) -> DoubleSubmits:
    """Duplicate a fraction of the orders, with new sequential ids and times a few seconds later.

    Only orders with a parseable time and a unique id are duplicated. A duplicate keeps its date,
    even if the time wraps past midnight, and its lines keep their line ids.
    """
    in_sample = is_sampled(seeded_hash(seed, "double_submit", ORDER_KEY), share)
    sampled = drop_duplicated_keys(orders.where(in_sample), "orderid").withColumn(
        "ordertime", parse_time("ordertime")
    )
    shift_seconds = between(
        seeded_hash(seed, "shift_seconds", ORDER_KEY), 1, DOUBLE_SUBMIT_SECONDS
    )
    duplicate_orders = checkpoint(
        with_position(sampled.dropna(subset=["ordertime"]), ORDER_KEY).withColumns(
            {
                "new_order_id": orders.select(F.max("orderid")).scalar()
                + F.col("position"),
                "shift_seconds": shift_seconds,
                "ordertime": format_time(second_of_day("ordertime") + shift_seconds),
            }
        )
    )
    id_mapping = duplicate_orders.select("orderid", "new_order_id")
    # Sampling depends only on the order id, so the lines can be filtered before the join.
    duplicate_lines = split_join(
        checkpoint(lines.where(in_sample)), id_mapping, "orderid"
    )
    line_counts = duplicate_lines.groupBy("new_order_id").count()

    def append_duplicates(originals: DataFrame, duplicates: DataFrame) -> DataFrame:
        renumbered = duplicates.withColumn("orderid", F.col("new_order_id")).select(
            originals.columns
        )
        return originals.withColumn("resubmitted", F.lit(False)).unionByName(
            renumbered.withColumn("resubmitted", F.lit(True))
        )

    return DoubleSubmits(
        orders=append_duplicates(orders, duplicate_orders),
        lines=append_duplicates(lines, duplicate_lines),
        copies=duplicate_orders.join(line_counts, "new_order_id", "left").select(
            "new_order_id",
            F.col("orderid").alias("source_order_id"),
            "shift_seconds",
            "ordertime",
            null_to_zero("count").alias("lines_copied"),
        ),
    )


def inject_customer_faults(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Inject null emails and extra whitespace, sampled independently."""
    return inject_whitespace(
        inject_nulls(customers, "email", CUSTOMER_KEY, seed=seed), seed=seed
    )


def inject_order_faults(
    orders: DataFrame, customers: DataFrame, seed: int = SEED
) -> DataFrame:
    """Inject negative totals, backdated orders, mixed date formats and random payment casing.

    Orders with a null or duplicate id pass through unchanged, with a null ``case_style``, because
    cleaning would drop them along with any injected faults.
    """
    duplicate_ids = checkpoint(
        orders.groupBy("orderid").count().where(F.col("count") > 1)
    )
    has_unique_id = F.isnotnull("orderid") & F.isnull("count")
    return (
        split_join(orders, duplicate_ids, "orderid", "left", counts="count")
        .transform(
            _apply_mutations,
            [_negation_mutation("totalamount", among=has_unique_id)],
            ORDER_KEY,
            seed,
        )
        .transform(inject_backdated_orders, customers, seed=seed, among=has_unique_id)
        .transform(
            inject_mixed_dates, "orderdate", ORDER_KEY, seed=seed, among=has_unique_id
        )
        .transform(
            inject_random_case, "paymenttype", ORDER_KEY, seed=seed, among=has_unique_id
        )
        .drop("count")
    )


def inject_line_faults(lines: DataFrame, seed: int = SEED) -> DataFrame:
    """Inject negative quantities and orphaned menu item ids, sampled independently."""
    return _apply_mutations(
        lines,
        [_negation_mutation("quantity"), _orphan_mutation("menuitemid")],
        LINE_KEY,
        seed,
    )


def inject_channel_case(exposures: DataFrame, seed: int = SEED) -> DataFrame:
    """Randomize the case of each impression's channel, treating duplicate rows independently."""
    indexed = with_copy_index(exposures)
    return inject_random_case(indexed, "channel", indexed.columns, seed).drop(
        COPY_INDEX_COLUMN
    )

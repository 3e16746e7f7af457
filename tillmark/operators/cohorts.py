"""Monthly acquisition cohorts and their retention.

Only ``cohort_activity`` reads orders. The other functions operate on its output, whose size
depends only on the number of months.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import calendar_months, month_start
from tillmark.functions.numbers import null_to_zero, safe_divide
from tillmark.sources.scratch import checkpoint


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Count distinct active customers by first-order month and cohort age in calendar months."""
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("order_date")).alias("months"))
        .withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            calendar_months("cohort_month", "month").alias("cohort_index"),
        )
        .agg(F.count("*").alias("total_count"))
    )


def _counts_by_cohort(activity: DataFrame) -> DataFrame:
    """Checkpoint one row per cohort, with a ``counts`` map from age to active customer count."""
    counts = F.map_from_entries(F.collect_list(F.struct("cohort_index", "total_count")))
    return checkpoint(activity.groupBy("cohort_month").agg(counts.alias("counts")))


def _active_count_at_age(age: Column | int) -> Column:
    return F.try_element_at("counts", F.lit(age))


def _pivot_by_age(activity: DataFrame, value_fn: Callable[[int], Column]) -> DataFrame:
    cohorts = _counts_by_cohort(activity)
    observed_ages = cohorts.select(F.explode(F.map_keys("counts")).alias("age"))
    (ages,) = observed_ages.select(F.collect_set("age")).first()
    return cohorts.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"),
        *(value_fn(age).alias(f"Month_{age}") for age in sorted(ages)),
    ).orderBy("cohort_month")


def cohort_count_matrix(activity: DataFrame) -> DataFrame:
    """Pivot active customers to a row per cohort and a column per observed age; gaps are null."""
    return _pivot_by_age(activity, _active_count_at_age)


def cohort_retention_matrix(activity: DataFrame) -> DataFrame:
    """Pivot cohort retention rates into columns ``Month_0``, ``Month_1``, ...; gaps are null."""
    return _pivot_by_age(
        activity, lambda age: _active_count_at_age(age) / _active_count_at_age(0)
    )


def retention_cells(matrix: DataFrame) -> DataFrame:
    """Unpivot a retention matrix to one row per cell, including nulls."""
    month_columns = matrix.columns[1:]
    retention_map = F.map_from_arrays(
        F.lit(month_columns), F.array(*month_columns)
    ).cast("map<string,double>")
    return matrix.select(
        "cohort_month", F.explode(retention_map).alias("month_column", "retention")
    )


def cohort_steepest_drop(activity: DataFrame) -> DataFrame:
    """Compute each cohort's month-over-month retention drops and flag the largest.

    Covers every month up to the latest in which any cohort is active. Months with no activity
    count as zero, and ties go to the earliest month.
    """
    cohorts = _counts_by_cohort(activity)
    last_active_month = F.add_months("cohort_month", F.array_max(F.map_keys("counts")))
    index = F.col("cohort_index")
    cohort_size, prev_count, curr_count = (
        null_to_zero(_active_count_at_age(age)) for age in (0, index - 1, index)
    )
    window = Window.partitionBy("cohort_month").orderBy(
        F.desc(prev_count - curr_count), index
    )
    return (
        cohorts.withColumn("latest", cohorts.select(F.max(last_active_month)).scalar())
        .withColumn(
            "cohort_index",
            F.explode(F.sequence(F.lit(0), calendar_months("cohort_month", "latest"))),
        )
        .where(index > 0)
        .select(
            "cohort_month",
            "cohort_index",
            safe_divide(curr_count, cohort_size).alias("retention"),
            safe_divide(prev_count - curr_count, cohort_size).alias("retention_drop"),
            (F.row_number().over(window) == 1).alias("is_steepest"),
        )
    )

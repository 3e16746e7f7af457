"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.joins import salt_count, split_join
from tillmark.sources.scratch import checkpoint

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

MOST_BROADCAST_ROWS = 100_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory and clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return checkpoint(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def columns_as_struct(df: DataFrame, exclude_columns: Sequence[str]) -> Column:
    """Pack the input columns into a ``row`` struct to avoid collisions with temporary columns."""
    escaped_names = (
        name.replace("`", "``") for name in df.drop(*exclude_columns).columns
    )
    return F.struct(*(F.col(f"`{name}`") for name in escaped_names)).alias("row")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    Rows are salted by ``salt_columns``. A group's aggregates are combined map-side, replicated for
    each salt that the group uses, and joined back on key and salt. The keys must not be null.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(*salt_columns), F.lit(salt_count(df)))
    )
    aggregates = [expr.alias(name) for name, expr in totals.items()]
    aggregated_df = (
        salted_df.groupBy(*keys)
        .agg(*aggregates, F.collect_set("_salt").alias("_salt"))
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted_df.join(aggregated_df, [*keys, "_salt"]).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_row_count: int
) -> DataFrame:
    """Join a narrow lookup table, using a broadcast if it is small or a skew-aware join if not."""
    if lookup_row_count <= MOST_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key)
    return split_join(df, lookup_df, key)

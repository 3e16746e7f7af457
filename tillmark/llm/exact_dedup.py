"""Exact deduplication: group by a 128-bit content hash, and compare bytes inside each group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.frames import (
    WHITE_SPACE,
    columns_as_struct,
    checkpoint_and_release_shuffles,
    text_or_empty,
    with_group_aggregates,
)
from tillmark.operators.joins import hot_key_condition

TextFunction = Callable[[Column], Column]

_ADDED_COLUMNS = ("keep_id", "group_size", "kept")
_SAMPLE_FRACTION = 0.05


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def content_hash(content: Column) -> Column:
    """Return a 128-bit hash. It only partitions rows, so even crafted collisions are harmless."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    prefer_longest: bool = False,
    hash_of: TextFunction = content_hash,
) -> DataFrame:
    """Add each row's duplicate group details (``keep_id``, ``group_size``) and a ``kept`` flag.

    Texts are compared byte for byte after ``normalise``. The row with the smallest ``doc_id`` is
    kept. With ``prefer_longest``, rows with the most code points before normalisation rank first.

    Null and empty texts are equal, and null ids rank last. Fully duplicated rows are each counted,
    and exactly one row per group is kept even on ties. Empty input returns an empty result.

    Texts are shuffled once, by hash. Hot keys that would skew a partition are detected by
    sampling and aggregated map-side instead, with the same result.
    """
    return _mark_duplicates(
        docs, _ADDED_COLUMNS, normalise, prefer_longest, hash_of
    ).select("row.*", *_ADDED_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction | None = None, prefer_longest: bool = False
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with only the input columns."""
    return (
        _mark_duplicates(docs, (), normalise, prefer_longest, content_hash)
        .where("kept")
        .select("row.*")
    )


def _mark_duplicates(
    docs: DataFrame,
    exclude_columns: tuple[str, ...],
    normalise: TextFunction | None,
    prefer_longest: bool,
    hash_of: TextFunction,
) -> DataFrame:
    text = text_or_empty("row.text")
    content = (normalise(text) if normalise else text).cast("binary")
    sort_key = F.struct(
        (-F.length(text) if prefer_longest else F.lit(0)).alias("shortness"),
        F.isnull("row.doc_id").alias("lacks_id"),
        F.col("row.doc_id").alias("doc_id"),
    )
    packed_df = docs.select(columns_as_struct(docs, exclude_columns))
    sample_df = packed_df.sample(fraction=_SAMPLE_FRACTION, seed=0).select(
        hash_of(content).alias("hash")
    )
    is_hot_key = hot_key_condition(sample_df, ["hash"])
    hashed_df = packed_df.withColumn("hash", hash_of(content))
    if is_hot_key is None:
        return _mark_by_partition_sort(hashed_df, content, sort_key)
    return _mark_by_partition_sort(
        hashed_df.where(~is_hot_key), content, sort_key
    ).unionByName(_mark_by_aggregation(hashed_df.where(is_hot_key), content, sort_key))


def _mark_by_partition_sort(
    hashed_df: DataFrame, content: Column, sort_key: Column
) -> DataFrame:
    """Mark duplicates with a window on hash and content. Content is computed after the shuffle."""
    rank_window = Window.partitionBy("hash", "content").orderBy("rank")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        hashed_df.repartition("hash")
        .withColumns({"content": content, "rank": sort_key})
        .select(
            "row",
            F.first("rank.doc_id").over(group_window).alias("keep_id"),
            F.count("*").over(group_window).alias("group_size"),
            (F.row_number().over(rank_window) == 1).alias("kept"),
        )
    )


def _mark_by_aggregation(
    hashed_df: DataFrame, content: Column, sort_key: Column
) -> DataFrame:
    """Mark duplicates by aggregating on hash and content. Checkpointed row ids break ties."""
    numbered_df = checkpoint_and_release_shuffles(
        hashed_df.withColumn("serial", F.monotonically_increasing_id())
    )
    aggregates = {
        "best": F.min(F.struct(sort_key.alias("rank"), "serial")),
        "group_size": F.count("*"),
    }
    return with_group_aggregates(
        numbered_df.withColumn("content", content),
        ["hash", "content"],
        aggregates,
        ["serial"],
    ).select(
        "row",
        F.col("best.rank.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("best.serial")).alias("kept"),
    )

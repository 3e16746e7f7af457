"""Seeded, exact-size sampling that handles duplicate rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.draws import seeded_hash

COPY_INDEX_COLUMN = "_copy"


def with_copy_index(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Number duplicate rows from 0 in ``COPY_INDEX_COLUMN``, making every row distinct.

    Duplicates are counted and then regenerated. Large groups are split into chunks and
    repartitioned across the cluster.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_count = F.col("_copies")
    start = F.col("_start")
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    small = counts.where(copy_count <= chunk).withColumn("_start", F.lit(0))
    large = (
        counts.where(copy_count > chunk)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), copy_count - 1, F.lit(chunk)))
        )
        .repartition(num_partitions, "_start")
    )
    indices = F.sequence(start, F.least(start + chunk, copy_count) - 1)
    return small.unionByName(large).select(
        *df.columns, F.explode(indices).alias(COPY_INDEX_COLUMN)
    )


class SampleSpec(NamedTuple):
    """A sample of ``n`` rows matching ``eligible``, marked in the ``flag`` column."""

    flag: str
    n: int
    eligible: Column


def flag_exact_sample(
    df: DataFrame, flag: str, n: int, eligible: Column, key: Sequence[str], seed: int
) -> DataFrame:
    """Add a ``flag`` that is true on exactly ``n`` eligible rows, or on all if there are fewer."""
    return flag_exact_samples(df, [SampleSpec(flag, n, eligible)], key, seed)


def flag_exact_samples(
    df: DataFrame, specs: Sequence[SampleSpec], key: Sequence[str], seed: int
) -> DataFrame:
    """Flag an independent, exact-size sample for each spec.

    Rows with the lowest hashes are selected, so one scan finds every sample's threshold without
    shuffling the table. Rows tied at a threshold are made distinct and rehashed to fill the
    remainder of the sample.
    """
    hash_cols = [
        F.when(spec.eligible, seeded_hash(seed, spec.flag, key)) for spec in specs
    ]
    candidates = (
        df.select(F.posexplode(F.array(*hash_cols)).alias("pick", "ticket"))
        .dropna()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("pick").orderBy("ticket"))
        )
        .where(F.col("place") <= max(spec.n for spec in specs) + 1)
        .collect()
    )
    for index, (spec, hash_col) in enumerate(zip(specs, hash_cols)):
        lowest_hashes = sorted(row.ticket for row in candidates if row.pick == index)
        df = _flag_lowest(df, spec, hash_col, lowest_hashes, seed)
    return df


def _flag_lowest(
    df: DataFrame,
    spec: SampleSpec,
    hash_col: Column,
    lowest_hashes: Sequence[int],
    seed: int,
) -> DataFrame:
    if len(lowest_hashes) <= spec.n:
        return df.withColumn(spec.flag, hash_col.isNotNull())
    threshold = lowest_hashes[spec.n]
    flagged = df.withColumn(spec.flag, F.coalesce(hash_col < threshold, F.lit(False)))
    num_remaining = lowest_hashes[: spec.n].count(threshold)
    if not num_remaining:
        return flagged
    tied = with_copy_index(df.where(hash_col == threshold))
    resampled = flag_exact_sample(
        tied, spec.flag, num_remaining, spec.eligible, tied.columns, seed
    )
    return flagged.where(~hash_col.eqNullSafe(threshold)).unionByName(
        resampled.drop(COPY_INDEX_COLUMN)
    )

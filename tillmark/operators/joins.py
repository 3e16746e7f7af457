"""Skew-aware and null-safe joins.

``salted_join`` and ``split_join`` are for facts that can't be pre-aggregated by the join key. Both
estimate hot keys from a sample. The estimate affects only partitioning, never the join result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import between, is_sampled, seeded_hash

_SAMPLE_FRACTION = 0.01
# Minimum sampled rows needed to estimate a key's frequency reliably.
_MIN_SAMPLED_ROWS = 20
_MAX_SALTS = 4096


def _shuffle_partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_count(df: DataFrame) -> int:
    """Return the number of salts, using several per partition so that hashing balances the load."""
    return min(8 * _shuffle_partition_count(df), _MAX_SALTS)


def hot_key_condition(
    sample: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> Column | None:
    """Return a predicate matching the sample's hot keys, or None if there are none.

    A key is hot if it would fill a quarter of an average shuffle partition, assuming at least 64
    partitions. All such keys are found, and there are at most four per partition. Each sampled
    row counts once unless a ``weight`` is given.
    """
    max_hot_keys = 4 * max(_shuffle_partition_count(sample), 64)
    # Cast keys to the same types before hashing so both sides of a join agree on the hot keys.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(sample.schema[key].dataType) for key in keys)
    )
    counts = dict(
        sample.select(
            key_hash.alias("key"),
            F.lit(1 if weight is None else weight).alias("weight"),
        )
        .rollup("key")
        .agg(F.sum("weight").alias("count"))
        .where(F.col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"), "key")
        .take(max_hot_keys + 1)
    )
    sample_size = counts.pop(None, 0)
    hot_keys = [
        key
        for key, row_count in counts.items()
        if row_count * max_hot_keys >= sample_size
    ]
    return key_hash.isin(hot_keys) if hot_keys else None


def sampled_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in a random sample, or None if there are none."""
    return hot_key_condition(
        df.select(*keys).sample(fraction=_SAMPLE_FRACTION, seed=0), keys
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Inner-join facts to a lookup table, salting hot keys to distribute them across partitions.

    Hot-key facts are salted by the unique ``row_id``, and their lookup rows are replicated for each
    salt. Sampling also uses that id, so Spark can push the filter below any cleaning keyed on it.
    """
    row_hash = seeded_hash(0, "salt", [row_id])
    is_hot_key = hot_key_condition(
        facts.where(is_sampled(row_hash, _SAMPLE_FRACTION)), keys
    )
    if is_hot_key is None:
        return facts.join(lookup, list(keys))
    num_salts = salt_count(facts)
    fact_salt = F.when(is_hot_key, between(row_hash, 0, num_salts - 1)).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", fact_salt)
        .join(lookup.withColumn("_salt", lookup_salt), [*keys, "_salt"])
        .drop("_salt")
    )


def split_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per key, without shuffling the hot keys.

    Facts that may be exact duplicates have no unique column to salt by, so hot keys use a
    broadcast join instead. The broadcast holds at most four lookup rows per partition.
    ``how`` is ``inner`` or any left join. If ``counts`` names a lookup column holding each key's
    fact count, sampling is skipped.
    """
    if counts:
        is_hot_key = hot_key_condition(lookup, [key], F.col(counts) * _SAMPLE_FRACTION)
    else:
        is_hot_key = sampled_hot_key_condition(facts, [key])
    if is_hot_key is None:
        return facts.join(lookup, key, how)
    hot_key_rows = facts.where(is_hot_key).join(
        F.broadcast(lookup.where(is_hot_key)), key, how
    )
    return facts.where(~is_hot_key).join(lookup, key, how).unionByName(hot_key_rows)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )

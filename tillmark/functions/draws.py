"""Deterministic sampling based on a seeded hash of each row's values.

``rand`` and ``sample`` depend on row order and partitioning, so a retried task could produce
different results. Hashing the row avoids this.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, key_cols: Sequence[str]) -> Column:
    """Hash the key columns to a uniform 64-bit integer; different salts give independent hashes."""
    # xxhash64 skips nulls, so hash the null flags too to distinguish (1, null) from (null, 1).
    null_flags = [F.isnull(column) for column in key_cols]
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols, *null_flags)


def is_sampled(hash_value: Column, share: float) -> Column:
    """Return true for approximately the fraction ``share`` of hash values."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    return F.shiftrightunsigned(hash_value, 11) < int(share * 2**53)


def between(hash_value: Column, low: int, high: int) -> Column:
    """Map a hash value to a uniform integer from ``low`` to ``high``, both inclusive."""
    return (F.pmod(hash_value, F.lit(high - low + 1)) + low).cast("int")

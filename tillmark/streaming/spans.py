"""Compute the id or day ranges (spans) that a batch covers, for data skipping on reads."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The lower and upper bounds of a range, both inclusive.
Span = tuple[int, int]

MAX_SPANS = 16
_MAX_BUCKETS = 4096


def _pieces(df: DataFrame, column: str, low_bits: int) -> list[Span]:
    """Return each equal-width bucket's min and max, widening buckets to fit ``_MAX_BUCKETS``."""
    values = df.select(F.col(column).cast("bigint").alias("value")).dropna()
    for shift in itertools.count(low_bits, step=8):
        buckets = values.groupBy(F.shiftright("value", shift)).agg(
            F.min("value"), F.max("value")
        )
        bucket_rows = buckets.orderBy("min(value)").take(_MAX_BUCKETS + 1)
        if len(bucket_rows) <= _MAX_BUCKETS:
            return [(low, high) for _, low, high in bucket_rows]


def compute_covering_spans(df: DataFrame, column: str, low_bits: int = 0) -> list[Span]:
    """Return at most ``MAX_SPANS`` spans that together cover every value of an integer column.

    A batch is mostly recent data with a few late records. Splitting at the widest gaps avoids
    reading everything between a late record and the rest. Values that differ only in their lowest
    ``low_bits`` bits are never split, which saves scans on high-cardinality columns.
    """
    bucket_spans = _pieces(df, column, low_bits)
    if not bucket_spans:
        return []
    gaps = [
        (end, start)
        for (_, end), (start, _) in zip(bucket_spans, bucket_spans[1:])
        if start > end + 1
    ]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1])
    bounds = [
        bucket_spans[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        bucket_spans[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def widen_spans(spans: Sequence[Span], margin: int) -> list[Span]:
    """Extend each span by ``margin`` at both ends."""
    return [(low - margin, high + margin) for low, high in spans]


def in_any_span(column: str, spans: Sequence[Span]) -> Column:
    """Build a predicate that tests if the column is in any span and supports Parquet pushdown."""
    predicates = [
        f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in spans
    ]
    return F.expr(" OR ".join(predicates) or "false")

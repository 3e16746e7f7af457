"""Column expressions for monetary amounts and ratios.

Amounts are summed exactly and divided once, at the end. Intermediate sums use integer cents,
which Spark adds, sorts and shuffles far faster than 20-digit decimals.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents."""
    return (_to_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a ``decimal(20,2)`` amount."""
    return (_to_column(cents) * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def cents_sum(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, in cents."""
    return F.sum(to_cents(amount))


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, as ``decimal(20,2)``."""
    return from_cents(cents_sum(amount))


def money_per_count(total_cents: Column | str, count: Column | str) -> Column:
    """Divide total cents by a count, as a double in currency units; null if the count is zero.

    Dividing integers only once ensures equal means give identical doubles (0.30 / 3 and
    0.10 / 1), which the statistical tests rely on to detect a constant sample.
    """
    return safe_divide(total_cents, _to_column(count) * 100)


def money_mean(amount: Column | str) -> Column:
    """Aggregate function: return the mean of the non-null amounts."""
    return money_per_count(cents_sum(amount), F.count(amount))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate function: return the weighted mean of the non-null values."""
    value = _to_column(value).cast("double")
    weight = _to_column(weight).cast("double")
    return safe_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))

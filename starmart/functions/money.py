"""Exact money arithmetic.

Amounts are stored as doubles, but a double sum depends on the order in which
rows arrive, which changes with partitioning. Sums are therefore taken over
decimals with a fixed scale, compared as decimals, and turned back into doubles
only for output. Percentages are computed as doubles from the exact sums and
rounded once, half away from zero, at two places of their decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the exact sums: the source amounts carry at most six decimals.
MONEY_SCALE = 6
MONEY_TYPE = f"decimal(38,{MONEY_SCALE})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    """An amount as an exact decimal."""
    return _col(c).cast(MONEY_TYPE)


def exact_sum(c: str | Column) -> Column:
    """Aggregate: the exact decimal sum of an amount column (nulls skipped)."""
    return F.sum(as_money(c))


def to_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def round2(c: str | Column) -> Column:
    """Round a double half away from zero to two decimals, once, from its shortest decimal form."""
    return F.round(_col(c).cast("double"), 2)


def ratio_percent(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator x 100, rounded to two places; null when the
    denominator is null or zero. Both sides are exact decimals or doubles."""
    num = to_double(numerator)
    den = to_double(denominator)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        round2(num / den * 100)
    )


def growth_percent(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous x 100, rounded; null without a usable previous value."""
    cur = to_double(current)
    prev = to_double(previous)
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        round2((cur - prev) / prev * 100)
    )

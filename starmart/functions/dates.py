"""Calendar helpers for the date dimension and the date-based analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: str | Column) -> Column:
    """The calendar date of a timestamp as the integer yyyyMMdd (null stays null)."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def key_to_date(key: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def year_month_label(year: str | Column, month: str | Column) -> Column:
    """'yyyy-MM' with a zero-padded month."""
    return F.concat(_col(year).cast("string"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0"))


# Meteorological seasons of the northern hemisphere, by month number.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def season(month: str | Column) -> Column:
    m = _col(month)
    return (
        F.when(m.isin(*WINTER_MONTHS), "Winter")
        .when(m.isin(*SPRING_MONTHS), "Spring")
        .when(m.isin(*SUMMER_MONTHS), "Summer")
        .otherwise("Autumn")
    )

"""Deterministic deduplication by key (the latest-row rule).

Of the rows sharing a key, the survivor is the one with the latest
``ModifiedDate`` (null is oldest); ties go to the greatest ``rowguid`` when the
table has one, then to the first differing column in table order, greater value
first, nulls lowest. A null key is one group. The order is total over the row,
so the survivor never depends on how rows were partitioned.

Plan shape: ``row_number() = 1`` over a window partitioned by the key. Spark
inserts a partial ``WindowGroupLimit`` before the shuffle, so repeated rows of a
key are already cut to one per map task before they move, which also keeps a
hot key from flooding a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import application_key

_RANK = "__row_rank"
_ORDERS: dict[tuple, list[Column]] = {}


def survivor_order(columns: Sequence[str], key: Sequence[str], needed: Sequence[str] | None = None) -> list[Column]:
    """Sort order whose first row is the survivor of a key group, up to the last ``needed`` column.

    The Column objects are built once per application and column list; jobs
    that deduplicate the same table many times (batch after batch) reuse them.
    """
    cache_key = (application_key(), tuple(columns), tuple(key), tuple(needed or ()))
    if cache_key not in _ORDERS:
        rest = [c for c in columns if c not in key]
        first = [c for c in ("ModifiedDate", "rowguid") if c in rest]
        ordered = first + [c for c in rest if c not in first]
        if needed:
            last = max((ordered.index(c) for c in needed if c not in key), default=0)
            ordered = ordered[: last + 1]
        _ORDERS[cache_key] = [F.col(c).desc_nulls_last() for c in ordered]
    return _ORDERS[cache_key]


def latest_rows(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = None,
    needed: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key under the latest-row rule; output keeps ``df``'s columns.

    With ``needed`` only those columns are returned, and rows are compared no further
    than the last of them. Rows that tie up to there hold the same needed values, so the
    result is the same, and Spark neither reads nor shuffles the columns behind it.

    ``cluster_by`` (a prefix of the key) hash-partitions the rows on those
    columns instead of the whole key. The window is still evaluated per key,
    but the output stays partitioned by ``cluster_by`` - order lines clustered
    by SalesOrderID meet their headers in the fact join without a second shuffle.
    """
    cols = list(columns) if columns is not None else df.columns
    if cluster_by:
        df = df.repartition(*[F.col(c) for c in cluster_by])
    order = survivor_order(cols, key, needed)
    w = Window.partitionBy(*[F.col(k) for k in key]).orderBy(*order)
    latest = df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
    return latest.select(*needed) if needed else latest

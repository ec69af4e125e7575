"""Exact positional window functions that do not funnel rows through one task.

``F.ntile`` or a running ``F.sum`` over a window with no (or a coarse)
``partitionBy`` sorts every row in a single task. Here the rows are first dealt into
ranges of their value, each range is ordered for itself, and what lies in
lower ranges is added as one number.

``ntile`` and ``running_sum`` use fixed ranges: a thousand for every factor of e between two
values. They follow from the value alone, so the plan stays lazy, can be recomputed anywhere and
needs no stored copy. A small whole number, which a large share of all rows may have, is a range of
its own and is cut further by the key. The table of ranges has some thousand rows, whatever the
number of rows.

``ordered_position`` takes any order instead. It samples the rows to cut even ranges, numbers them
inside each range and checkpoints them, so that every branch of the plan sees the same ranges. Its
offsets, one row per range and group, are broadcast if the groups are few and joined by a
shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.storage import ensure_checkpoint_dir

_PID = "__range_id"
_LOCAL = "__local_pos"
_FIRST = "__first_pos"
_CNT = "__range_rows"
_OFF = "__rows_before"


def _ranges(df: DataFrame, groups: Sequence[str], order: Sequence[Column], num_ranges: int | None) -> DataFrame:
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def _shared(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df``: one materialisation that every branch reads."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ordered_position(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    position_col: str = "position",
    size_col: str | None = None,
    num_ranges: int | None = None,
    few_groups: bool = True,
) -> DataFrame:
    """Add the 0-based position of each row within its group in the given total order.

    ``order`` must make the order total (end it with a unique key). ``size_col``
    optionally receives the group's row count. The offsets table has one row
    per (range, group); it is broadcast when ``few_groups`` says the number of
    groups is bounded (none, or years), and joined by a shuffle otherwise (for
    example one group per customer).
    """
    ranged = _ranges(df, groups, order, num_ranges)
    # monotonically_increasing_id is (range id << 33) + row number inside the range.
    numbered = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    numbered = _shared(numbered)
    stats = numbered.groupBy(_PID, *groups).agg(F.count(F.lit(1)).alias(_CNT), F.min(_LOCAL).alias(_FIRST))
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn(_OFF, F.coalesce(F.sum(_CNT).over(before), F.lit(0)))
    if size_col:
        stats = stats.withColumn(size_col, F.sum(_CNT).over(Window.partitionBy(*groups)))
    renamed = {g: f"__group_{i}" for i, g in enumerate(groups)}
    keep = [F.col(_PID).alias("__stats_range")] + [F.col(g).alias(renamed[g]) for g in groups]
    keep += [F.col(_OFF), F.col(_FIRST)] + ([F.col(size_col)] if size_col else [])
    cond = F.col(_PID) == F.col("__stats_range")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(renamed[g]))  # a null group is one group
    offsets = stats.select(*keep)
    out = numbered.join(F.broadcast(offsets) if few_groups else offsets, cond)
    out = out.withColumn(position_col, F.col(_OFF) + F.col(_LOCAL) - F.col(_FIRST))
    return out.drop(_PID, _LOCAL, _OFF, _FIRST, "__stats_range", *renamed.values())


def tile_of(position: Column, size: Column, tiles: int) -> Column:
    """NTILE group (1..tiles) of a 0-based position among ``size`` rows.

    With q, r = divmod(size, tiles) the first r groups hold q + 1 rows and the
    rest q rows, exactly as SQL NTILE splits them.
    """
    q = F.floor(size / tiles).cast("long")
    r = (size % tiles).cast("long")
    c = r * (q + 1)
    safe_q = F.greatest(q, F.lit(1))
    return (
        F.when(position < c, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - c) / safe_q) + 1)
        .cast("int")
    )


#: Ranges for a factor of e between values, and between the keys of rows with one value.
VALUE_RANGES = 1000
KEY_RANGES = 50
#: Whole numbers below this bound never share a range.
SINGLE_VALUES = 999


def value_range(value: Column, per_factor: int = VALUE_RANGES) -> Column:
    """The number of a value's range; it never falls as the value grows."""
    number = value.cast("double")
    return (F.signum(number) * F.floor(F.ln(F.abs(number) + 1) * per_factor)).cast("int")


def _in_ranges(df: DataFrame, value: str, key: str, whole: Column) -> DataFrame:
    """Adds ``__high`` and ``__low``; rows go by (value, key) as they go by (range, value, key)."""
    single = whole & (F.abs(F.col(value)) < SINGLE_VALUES)
    return df.withColumns(
        {"__high": value_range(F.col(value)), "__low": F.when(single, value_range(F.col(key), KEY_RANGES)).otherwise(0)}
    )


def ntile(
    df: DataFrame,
    tiles: int,
    value: str,
    key: str,
    groups: Sequence[str] = (),
    tile_col: str = "tile",
    whole: Column | None = None,
) -> DataFrame:
    """Exact NTILE(tiles) over rows by ``value``, then the unique numeric ``key``, within few ``groups``.

    ``whole`` says for which rows all values compared with each other are whole numbers; by default none.
    """
    ranged = _in_ranges(df, value, key, F.lit(False) if whole is None else whole)
    counts = ranged.groupBy(*groups, "__high", "__low").agg(F.count(F.lit(1)).alias("__n"))
    lower = Window.partitionBy(*groups).orderBy("__high", "__low")
    renamed = {name: f"__of_{name}" for name in [*groups, "__high", "__low"]}
    before = counts.select(
        *(F.col(name).alias(new) for name, new in renamed.items()),
        (F.sum("__n").over(lower) - F.col("__n")).alias("__before"),
        F.sum("__n").over(Window.partitionBy(*groups)).alias("__size"),
    )
    same = F.lit(True)
    for name, new in renamed.items():
        same = same & (F.col(name).eqNullSafe(F.col(new)) if name in groups else F.col(name) == F.col(new))
    inside = F.row_number().over(Window.partitionBy(*groups, "__high", "__low").orderBy(value, key))
    position = F.col("__before") + inside - 1
    tiled = ranged.join(before, same).withColumn(tile_col, tile_of(position, F.col("__size"), tiles))
    return tiled.drop("__high", "__low", "__before", "__size", *renamed.values())


def running_sum(df: DataFrame, value: str, key: str, sum_col: str = "running_sum", total_col: str = "total") -> DataFrame:
    """Adds the sum of ``value`` over this and all earlier rows, highest value first, then by ``key``, and the sum of all."""
    ranged = df.withColumn("__range", value_range(F.col(value)))
    sums = ranged.groupBy(F.col("__range").alias("__of")).agg(F.sum(value).alias("__sum"))
    before = sums.select(
        "__of",
        (F.sum("__sum").over(Window.orderBy(F.col("__of").desc())) - F.col("__sum")).alias("__before"),
        F.sum("__sum").over(Window.partitionBy()).alias(total_col),
    )
    order = Window.partitionBy("__range").orderBy(F.col(value).desc(), F.col(key).asc())
    inside = F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = ranged.join(before, F.col("__range") == F.col("__of")).withColumn(sum_col, F.col("__before") + inside)
    return summed.drop("__range", "__of", "__before")

"""Distributed NTILE and running totals equal Spark's single-partition windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.ranking import _in_ranges, ntile, ordered_position, running_sum


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(7)
    # Heavy ties: a third of the rows share one value, the rest spread over a few.
    rows = [(k, rnd.choice([1, 1, 1, 2, 3, 4, 5, 6]), k % 4) for k in range(1, 2001)]
    return spark.createDataFrame(rows, "key bigint, v bigint, g int").repartition(5)


@pytest.mark.parametrize("tiles", [4, 5, 7])
@pytest.mark.parametrize("whole", [False, True])
def test_ntile_equals_window_ntile(values, tiles, whole):
    order = [F.col("v").asc(), F.col("key").asc()]
    ours = ntile(values, tiles, "v", "key", ["g"], "t", F.lit(whole))
    native = values.withColumn("t", F.ntile(tiles).over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, ours.select("key", "t").collect())) == sorted(map(tuple, native.select("key", "t").collect()))


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 11, 59])
def test_ntile_small_groups(spark, n):
    df = spark.createDataFrame([(k,) for k in range(n)], "key bigint")
    ours = ntile(df, 5, "key", "key", tile_col="t")
    native = df.withColumn("t", F.ntile(5).over(Window.orderBy("key")))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, native.collect()))


def test_positions_are_a_permutation(values):
    out = ordered_position(values, [F.col("v").desc(), F.col("key").asc()], position_col="p", num_ranges=6)
    positions = sorted(r.p for r in out.collect())
    assert positions == list(range(values.count()))


def test_running_sum_equals_window(values):
    dec = values.withColumn("amount", (F.col("v") * F.lit(1.25)).cast("decimal(38,6)"))
    order = [F.col("amount").desc(), F.col("key").asc()]
    ours = running_sum(dec, "amount", "key", "cum")
    native = dec.withColumn(
        "cum", F.sum("amount").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    assert sorted(map(tuple, ours.select("key", "cum").collect())) == sorted(map(tuple, native.select("key", "cum").collect()))


def test_ranking_is_exact_for_any_amounts(spark):
    """Negative, zero, close and far amounts, nulls in the group, and keys far from zero."""
    rnd = random.Random(3)
    amounts = [0, 0.000001, -0.000001, 1, 1.000001, -5000, 1e9, 998, 999, 1000, *(rnd.lognormvariate(5, 4) * rnd.choice([1, 1, -1]) for _ in range(500))]
    rows = [(10**12 + 3 * i, round(float(a), 6), [None, 1][i % 2]) for i, a in enumerate(amounts + amounts[:100])]
    df = spark.createDataFrame(rows, "key bigint, a double, g int").withColumn("a", F.col("a").cast("decimal(38,6)"))
    tiled = ntile(df, 5, "a", "key", ["g"], "t").select("key", "t")
    assert sorted(map(tuple, tiled.collect())) == sorted(
        map(tuple, df.select("key", F.ntile(5).over(Window.partitionBy("g").orderBy("a", "key"))).collect())
    )
    every = Window.orderBy(F.col("a").desc(), "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = running_sum(df, "a", "key").select("key", "running_sum", "total")
    assert sorted(map(tuple, summed.collect())) == sorted(
        map(tuple, df.select("key", F.sum("a").over(every), F.sum("a").over(Window.partitionBy())).collect())
    )


def test_rows_of_one_value_are_spread(values):
    """A value that a large share of all rows has is ordered by several tasks."""
    ranged = _in_ranges(values.withColumn("v", F.lit(1)), "v", "key", F.lit(True))
    sizes = [r["count"] for r in ranged.groupBy("__high", "__low").count().collect()]
    assert len(sizes) > 50 and max(sizes) < values.count() / 20

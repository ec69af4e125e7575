"""Data-quality checks: hand-computed counts, planted faults and the gate."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans import refresh
from starmart.sources.catalog import Layers
from starmart.sources.tables import RawTables


def _count(df, col, check):
    return quality.row_checks(df, {"c": check(col)}).collect()[0]["invalid_count"]


def test_positive_and_non_negative(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (1,)], "v int")
    assert _count(df, "v", quality.positive) == 3
    assert _count(df, "v", quality.non_negative) == 1


def test_orphans_rows_keys_and_unmatched(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    assert quality.orphan_rows(child, "k", parent, "k").collect()[0][0] == 2
    assert quality.orphan_keys(child, "k", parent, "k").collect()[0][0] == 1
    fact = child.select(
        F.col("k").alias("CustomerKey"), *[F.lit(1).cast("bigint").alias(c) for c in
                                           ("ProductKey", "DateKey", "TerritoryKey", "SalesPersonKey")]
    )
    dims = {
        "fact_sales": fact,
        "dim_customer": parent.select(F.col("k").alias("CustomerKey")),
        "dim_product": parent.select(F.col("k").alias("ProductKey")),
        "dim_date": parent.select(F.col("k").alias("DateKey")),
        "dim_territory": parent.select(F.col("k").alias("TerritoryKey")),
        "dim_salesperson": parent.select(F.col("k").alias("SalesPersonKey")),
    }
    out = dict(tuple(r) for r in quality.unmatched_fact_audit(dims.__getitem__).collect())
    assert out == {"dim_customer": 3, "dim_product": 0, "dim_date": 0, "dim_territory": 0, "dim_salesperson": 0}


def test_null_and_duplicate_keys(spark):
    dim = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    out = dict(tuple(r) for r in quality.key_checks(dim, "dim_x", "k").collect())
    assert out == {"null_key:dim_x.k": 2, "duplicate_key:dim_x.k": 2}


def test_date_order_passes_nulls_and_equal(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(t(2022, 1, 2), t(2022, 1, 1)), (t(2022, 1, 1), t(2022, 1, 1)), (t(2022, 1, 1), None)],
        "OrderDate timestamp_ntz, ShipDate timestamp_ntz",
    )
    assert quality.row_checks(df, {"c": quality.date_order("OrderDate", "ShipDate")}).collect()[0][1] == 1


def test_gate_names_every_failure(spark):
    report = quality.finish_report(
        [spark.createDataFrame([("a:t.c", 0), ("b:t.c", 3), ("c:t.c", 1)], "check string, invalid_count bigint")]
    )
    with pytest.raises(quality.QualityGateError) as err:
        quality.quality_gate(report)
    assert err.value.failures == [("b:t.c", 3), ("c:t.c", 1)]


def test_real_tables_pass_both_gates(spark, data_dir):
    rt = RawTables.of(spark, os.path.join(data_dir, "sf0.001"))
    assert all(passed for _, _, passed in quality.silver_quality_report(rt.conformed).collect())
    assert all(passed for _, _, passed in quality.gold_quality_report(rt.star.tables().__getitem__).collect())


@pytest.mark.parametrize(
    "table,fault,check",
    [
        ("sales_order_detail", lambda: F.when(F.col("SalesOrderDetailID") % 5 == 0, 0).otherwise(F.col("OrderQty")),
         "positive:sales_order_detail.OrderQty"),
        ("sales_order_detail", lambda: F.when(F.col("SalesOrderDetailID") % 7 == 0, -1.0).otherwise(F.col("LineTotal")),
         "non_negative:sales_order_detail.LineTotal"),
        ("sales_order_header", lambda: F.when(F.col("SalesOrderID") % 3 == 0, 10**9).otherwise(F.col("CustomerID")),
         "orphan:sales_order_header.CustomerID"),
    ],
)
def test_planted_fault_stops_silver_publish(spark, data_dir, table, fault, check):
    column = {"positive:sales_order_detail.OrderQty": "OrderQty",
              "non_negative:sales_order_detail.LineTotal": "LineTotal",
              "orphan:sales_order_header.CustomerID": "CustomerID"}[check]
    rt = RawTables(spark, os.path.join(data_dir, "sf0.001"))

    def faulty(name):
        df = rt.raw(name)
        return df.withColumn(column, fault().cast(df.schema[column].dataType)) if name == table else df

    layers = Layers(silver=f"silver_fault_{abs(hash(check)) % 10**6}")
    with pytest.raises(quality.QualityGateError) as err:
        refresh.silver_refresh(spark, faulty, layers)
    assert check in {name for name, _ in err.value.failures}
    assert not spark.catalog.databaseExists(layers.silver)

"""Properties: every quality check fires on its planted fault, results do not depend
on partitioning, and revenue splits add up to the fact's revenue."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import quality
from starmart.sources.tables import RawTables
from starmart.specs import ENTITIES

T = dt.datetime(2022, 1, 1)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, ENTITIES[name].schema())


def _blank(name, **values):
    return tuple(values.get(c) for c in ENTITIES[name].column_names)


def test_every_silver_check_fires(spark):
    # Made-up conformed tables, each carrying one fault per silver check.
    tables = {
        "address": [_blank("address"), _blank("address", AddressID=1)],
        "country_region": [_blank("country_region")],
        "customer_account": [_blank("customer_account"), _blank("customer_account", CustomerID=1)],
        "person": [_blank("person")],
        "product": [_blank("product"), _blank("product", ProductID=5, ProductSubcategoryID=99)],
        "product_category": [_blank("product_category"), _blank("product_category", ProductCategoryID=1)],
        "product_subcategory": [_blank("product_subcategory"),
                                _blank("product_subcategory", ProductSubcategoryID=1, ProductCategoryID=98)],
        "sales_order_header": [
            _blank("sales_order_header"),
            _blank("sales_order_header", SalesOrderID=1, OrderDate=T, ShipDate=T - dt.timedelta(days=1),
                   DueDate=T - dt.timedelta(days=2), CustomerID=77, TerritoryID=66),
        ],
        "sales_order_detail": [
            _blank("sales_order_detail", SalesOrderID=1, OrderQty=0, ProductID=55, UnitPrice=-1.0, LineTotal=-2.0),
        ],
        "sales_person": [_blank("sales_person", BusinessEntityID=1)],
        "sales_territory": [_blank("sales_territory", TerritoryID=1)],
        "state_province": [_blank("state_province", StateProvinceID=1)],
    }
    frames = {n: _table(spark, n, rows) for n, rows in tables.items()}
    report = {r.check: r.invalid_count for r in quality.silver_quality_report(frames.__getitem__).collect()}
    assert len(report) == 19
    assert all(count > 0 for count in report.values()), [c for c, n in report.items() if n == 0]


def test_every_gold_check_fires(spark):
    def dim(key, keys):
        return spark.createDataFrame([(k,) for k in keys], f"{key} bigint")

    star = {
        "dim_customer": dim("CustomerKey", [1, 1, None]),
        "dim_product": dim("ProductKey", [1, 1, None]),
        "dim_territory": dim("TerritoryKey", [1, 1, None]),
        "dim_salesperson": dim("SalesPersonKey", [1, 1, None]),
        "dim_date": spark.createDataFrame([(20220101,), (20220101,), (None,)], "DateKey int"),
        "fact_sales": spark.createDataFrame(
            [(None, None, None, None, None, None, None, 0, -1.0), (1, 1, 20990101, 9, 9, 9, 9, 1, 1.0)],
            "SalesOrderID bigint, SalesOrderDetailID bigint, DateKey int, CustomerKey bigint, ProductKey bigint, "
            "TerritoryKey bigint, SalesPersonKey bigint, OrderQty int, LineTotal double",
        ),
    }
    report = {r.check: r.invalid_count for r in quality.gold_quality_report(star.__getitem__).collect()}
    assert len(report) == 22
    assert all(count > 0 for count in report.values()), [c for c, n in report.items() if n == 0]


@pytest.mark.parametrize("name", ["rfm_segmentation", "customer_lifetime_value", "product_pairs",
                                  "customer_segment_progression", "purchase_interval_by_segment"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    results = []
    for partitions in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            df = getattr(jobs, name)(spark, root).drop("Recency")
            results.append(sorted(map(tuple, df.collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_revenue_splits_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    star = RawTables.of(spark, root).star
    dated = star.fact_sales.join(star.dim_date.select("DateKey"), "DateKey", "left_semi")
    total = dated.agg(F.sum(F.col("LineTotal").cast("decimal(38,6)"))).collect()[0][0]

    def decimal_sum(df, col):
        return sum(Decimal(repr(v)) for v in df.select(col).toPandas()[col])

    weekday = decimal_sum(jobs.sales_by_weekday_season(spark, root), "TotalSales")
    monthly = decimal_sum(jobs.monthly_sales_anomalies(spark, root), "MonthlySales")
    with_product = dated.join(star.dim_product.select("ProductKey"), "ProductKey", "left_semi")
    product_total = with_product.agg(F.sum(F.col("LineTotal").cast("decimal(38,6)"))).collect()[0][0]
    category = decimal_sum(jobs.category_revenue_share(spark, root), "TotalRevenue")
    assert abs(weekday - total) < Decimal("0.001")
    assert abs(monthly - total) < Decimal("0.001")
    assert abs(category - product_total) < Decimal("0.001")

"""Tiny hand-made star schemas for boundary cases.

All names, keys and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.star import build_dim_date

FACT_SCHEMA = (
    "SalesOrderID bigint, SalesOrderDetailID bigint, DateKey int, CustomerKey bigint, SalesPersonKey bigint, "
    "TerritoryKey bigint, ProductKey bigint, OrderQty int, UnitPrice double, UnitPriceDiscount double, "
    "LineTotal double, SubTotal double, TaxAmt double, Freight double, TotalDue double"
)


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def fact(spark: SparkSession, lines: list[dict]) -> DataFrame:
    """Lines given as dicts with date, amount and optional order, customer, product, territory, salesperson, qty."""
    rows = []
    for i, line in enumerate(lines):
        d = line["date"]
        rows.append(
            (
                line.get("order", i + 1),
                i + 1,
                _key(d) if d else None,
                line.get("customer", 1),
                line.get("salesperson"),
                line.get("territory"),
                line.get("product", 1),
                line.get("qty", 1),
                float(line["amount"]),
                0.0,
                float(line["amount"]),
                0.0,
                0.0,
                0.0,
                0.0,
            )
        )
    return spark.createDataFrame(rows, FACT_SCHEMA)


def dim_date(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    header = spark.createDataFrame(
        [(dt.datetime(d.year, d.month, d.day),) for d in dates], "OrderDate timestamp_ntz"
    )
    return build_dim_date(header)


def dim_customer(spark: SparkSession, keys: list[int]) -> DataFrame:
    return spark.createDataFrame(
        [(k, f"AC{k:08d}", f"Customer {k}", 1) for k in keys],
        "CustomerKey bigint, AccountNumber string, CustomerName string, TerritoryID bigint",
    )


def dim_product(spark: SparkSession, products: list[tuple]) -> DataFrame:
    """products: (key, name, category, standard_cost)."""
    return spark.createDataFrame(
        [(k, name, f"P-{k}", None, None, cost, cost, None, cat) for k, name, cat, cost in products],
        "ProductKey bigint, ProductName string, ProductNumber string, Color string, Size string, "
        "StandardCost double, ListPrice double, Subcategory string, Category string",
    )

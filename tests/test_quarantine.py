"""Order rows that fail a check are set aside with its name; the others pass on unchanged.

All orders here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.operators.quality import quarantine_orders

DAY = dt.datetime(2024, 3, 1)
EARLIER = dt.datetime(2024, 2, 1)

HEADERS = [
    # SalesOrderID, OrderDate, ShipDate, DueDate, CustomerID, TerritoryID
    (1, DAY, DAY, DAY, 10, 5),
    (2, DAY, EARLIER, DAY, 10, 5),
    (3, DAY, DAY, EARLIER, 10, 5),
    (4, DAY, DAY, DAY, 99, 5),
    (5, DAY, DAY, DAY, 10, 99),
    (6, DAY, EARLIER, DAY, 99, 5),
    (7, DAY, None, None, None, None),
]
LINES = [
    # SalesOrderID, SalesOrderDetailID, OrderQty, UnitPrice, LineTotal, ProductID
    (1, 1, 1, 2.0, 2.0, 707),
    (1, 2, 0, 2.0, 0.0, 707),
    (1, 3, None, 2.0, 2.0, 707),
    (1, 4, 1, -2.0, 2.0, 707),
    (1, 5, 1, 2.0, -2.0, 707),
    (1, 6, 1, 2.0, 2.0, 999),
    (1, 7, 1, None, None, None),
]


@pytest.fixture(scope="module")
def split(spark):
    ids = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} bigint")
    return quarantine_orders(
        spark.createDataFrame(
            HEADERS,
            "SalesOrderID bigint, OrderDate timestamp_ntz, ShipDate timestamp_ntz, DueDate timestamp_ntz, "
            "CustomerID bigint, TerritoryID bigint",
        ),
        spark.createDataFrame(
            LINES,
            "SalesOrderID bigint, SalesOrderDetailID bigint, OrderQty int, UnitPrice double, LineTotal double, "
            "ProductID bigint",
        ),
        ids("CustomerID", 10, None),
        ids("ProductID", 707),
        ids("TerritoryID", 5),
    )


def test_every_check_names_its_row(split):
    found = {(r.SalesOrderID, r.SalesOrderDetailID, r.check) for r in split.quarantine.collect()}
    assert found == {
        (2, None, "date_order:sales_order_header.ShipDate"),
        (3, None, "date_order:sales_order_header.DueDate"),
        (4, None, "orphan:sales_order_header.CustomerID"),
        (5, None, "orphan:sales_order_header.TerritoryID"),
        (6, None, "date_order:sales_order_header.ShipDate"),
        (6, None, "orphan:sales_order_header.CustomerID"),
        (1, 2, "positive:sales_order_detail.OrderQty"),
        (1, 3, "positive:sales_order_detail.OrderQty"),
        (1, 4, "non_negative:sales_order_detail.UnitPrice"),
        (1, 5, "non_negative:sales_order_detail.LineTotal"),
        (1, 6, "orphan:sales_order_detail.ProductID"),
    }


def test_passing_rows_are_unchanged(split):
    assert sorted(map(tuple, split.header.select("SalesOrderID", "OrderDate", "ShipDate", "DueDate", "CustomerID", "TerritoryID").collect())) == [
        HEADERS[0],
        HEADERS[6],
    ]
    assert sorted(r.SalesOrderDetailID for r in split.detail.collect()) == [1, 7]

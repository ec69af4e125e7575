"""Silver to gold: the five dimensions and the sales fact.

Dimension keys are the conformed source ids; ``DateKey`` is the order date as
``yyyyMMdd``. Builders are pure DataFrame functions, so a caller can feed them
conformed tables from Parquet extracts, from silver catalog tables or from a
test's hand-made rows alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key


def _full_name(first: str, middle: str, last: str):
    """First, middle and last name joined by single spaces, nulls skipped, trimmed; never null."""
    return F.trim(F.concat_ws(" ", F.col(first), F.col(middle), F.col(last)))


def build_dim_customer(customer: DataFrame, person: DataFrame) -> DataFrame:
    people = person.select(
        F.col("BusinessEntityID").alias("_pid"), "FirstName", "MiddleName", "LastName"
    )
    joined = customer.join(people, customer["PersonID"] == people["_pid"], "left")
    return joined.select(
        F.col("CustomerID").alias("CustomerKey"),
        "AccountNumber",
        _full_name("FirstName", "MiddleName", "LastName").alias("CustomerName"),
        "TerritoryID",
    )


def build_dim_product(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    sub = subcategory.select(
        F.col("ProductSubcategoryID").alias("_sid"),
        F.col("ProductCategoryID").alias("_cid"),
        F.col("Name").alias("Subcategory"),
    )
    cat = category.select(F.col("ProductCategoryID").alias("_cid2"), F.col("Name").alias("Category"))
    joined = product.join(sub, product["ProductSubcategoryID"] == sub["_sid"], "left").join(
        cat, F.col("_cid") == cat["_cid2"], "left"
    )
    return joined.select(
        F.col("ProductID").alias("ProductKey"),
        F.col("Name").alias("ProductName"),
        "ProductNumber",
        "Color",
        "Size",
        "StandardCost",
        "ListPrice",
        "Subcategory",
        "Category",
    )


def build_dim_territory(territory: DataFrame) -> DataFrame:
    return territory.select(
        F.col("TerritoryID").alias("TerritoryKey"),
        F.col("Name").alias("Territory"),
        "CountryRegionCode",
        "Group",
    )


def build_dim_salesperson(sales_person: DataFrame, person: DataFrame) -> DataFrame:
    people = person.select(F.col("BusinessEntityID").alias("_pid"), "FirstName", "MiddleName", "LastName")
    joined = sales_person.join(people, sales_person["BusinessEntityID"] == people["_pid"], "left")
    return joined.select(
        F.col("BusinessEntityID").alias("SalesPersonKey"),
        _full_name("FirstName", "MiddleName", "LastName").alias("SalesPersonName"),
        "TerritoryID",
        "SalesQuota",
        "Bonus",
        "CommissionPct",
        "SalesYTD",
        "SalesLastYear",
    )


def build_dim_date(header: DataFrame) -> DataFrame:
    """One row per observed calendar order date (orders without lines included).

    The row count is bounded by the calendar (at most 366 per year of orders),
    which is what lets the analytics broadcast this dimension safely.
    """
    dated = header.where(F.col("OrderDate").isNotNull()).select(
        date_key("OrderDate").alias("DateKey"), "OrderDate"
    )
    days = dated.groupBy("DateKey").agg(F.min("OrderDate").alias("OrderDate"))
    d = F.to_date("OrderDate")
    return days.select(
        "DateKey",
        "OrderDate",
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.weekofyear(d).alias("Week"),
        F.dayofmonth(d).alias("Day"),
        F.date_format(d, "EEEE").alias("WeekDay"),
    )


#: What the star reads of the entities that have wide columns besides.
READ_COLUMNS = {
    "person": ("BusinessEntityID", "FirstName", "MiddleName", "LastName"),
    "customer_account": ("CustomerID", "PersonID", "TerritoryID", "AccountNumber"),
    "sales_order_header": (
        "SalesOrderID",
        "OrderDate",
        "CustomerID",
        "SalesPersonID",
        "TerritoryID",
        "SubTotal",
        "TaxAmt",
        "Freight",
        "TotalDue",
    ),
    "sales_order_detail": (
        "SalesOrderID",
        "SalesOrderDetailID",
        "OrderQty",
        "ProductID",
        "UnitPrice",
        "UnitPriceDiscount",
        "LineTotal",
    ),
}

FACT_COLUMNS = (
    "SalesOrderID",
    "SalesOrderDetailID",
    "DateKey",
    "CustomerKey",
    "SalesPersonKey",
    "TerritoryKey",
    "ProductKey",
    "OrderQty",
    "UnitPrice",
    "UnitPriceDiscount",
    "LineTotal",
    "SubTotal",
    "TaxAmt",
    "Freight",
    "TotalDue",
)


# Schema of the fact as the builder produces it.
FACT_SCHEMA = (
    "SalesOrderID bigint, SalesOrderDetailID bigint, DateKey int, CustomerKey bigint, SalesPersonKey bigint, "
    "TerritoryKey bigint, ProductKey bigint, OrderQty int, UnitPrice double, UnitPriceDiscount double, "
    "LineTotal double, SubTotal double, TaxAmt double, Freight double, TotalDue double"
)


def build_fact_sales(
    detail: DataFrame, header: DataFrame, line_columns: Sequence[str] = (), order_columns: Sequence[str] = ()
) -> DataFrame:
    """One row per conformed line whose order has a conformed header.

    ``line_columns`` and ``order_columns`` name further columns of the lines and headers to
    carry along, for reports on attributes that the star itself does not hold.

    Both sides are large, so this is a shuffle join on SalesOrderID; an order
    has a bounded number of lines, so the key does not skew. Header amounts
    repeat on every line of the order.
    """
    h = header.select(
        "SalesOrderID",
        date_key("OrderDate").alias("DateKey"),
        F.col("CustomerID").alias("CustomerKey"),
        F.col("SalesPersonID").alias("SalesPersonKey"),
        F.col("TerritoryID").alias("TerritoryKey"),
        "SubTotal",
        "TaxAmt",
        "Freight",
        "TotalDue",
        *order_columns,
    )
    d = detail.select(
        "SalesOrderID",
        "SalesOrderDetailID",
        F.col("ProductID").alias("ProductKey"),
        "OrderQty",
        "UnitPrice",
        "UnitPriceDiscount",
        "LineTotal",
        *line_columns,
    )
    return d.join(h, "SalesOrderID", "inner").select(*FACT_COLUMNS, *line_columns, *order_columns)


@dataclass
class Star:
    """The five dimensions and the fact, built lazily from a conformed-table lookup."""

    conformed: Callable[[str], DataFrame]

    @cached_property
    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self.conformed("customer_account"), self.conformed("person"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return build_dim_product(
            self.conformed("product"), self.conformed("product_subcategory"), self.conformed("product_category")
        )

    @cached_property
    def dim_territory(self) -> DataFrame:
        return build_dim_territory(self.conformed("sales_territory"))

    @cached_property
    def dim_salesperson(self) -> DataFrame:
        return build_dim_salesperson(self.conformed("sales_person"), self.conformed("person"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.conformed("sales_order_header"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return build_fact_sales(self.conformed("sales_order_detail"), self.conformed("sales_order_header"))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_territory": self.dim_territory,
            "dim_salesperson": self.dim_salesperson,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }


def build_star(conformed: Callable[[str], DataFrame]) -> Star:
    return Star(conformed)

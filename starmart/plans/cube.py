"""The dashboard's dataset: sales by period, territory and category with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import year_month_label
from starmart.functions.money import exact_sum, to_double


def _one_or_all(value: str, name: str) -> Column:
    """Both groups that a row counts in: that of its own value, and that of all values."""
    own = F.struct(F.lit(False).alias("all"), F.col(value).alias(name))
    total = F.struct(F.lit(True).alias("all"), F.lit(None).alias(name))
    return F.explode(F.array(own, total))


def sales_cube(fact: DataFrame, dim_product: DataFrame, dim_territory: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, units, orders and customers per period, territory and category.

    A period is a month, a year or 'All'. ``AllTerritories`` and ``AllCategories`` mark
    subtotals; a null territory or category without the mark is an unknown one.

    Distinct counts do not add up over subtotals, so lines are first reduced to one row per
    order and category, then to one per customer, month, territory and category. Only those
    rows are repeated for the twelve groupings. An order has one month and territory but may
    have several categories: one of them is marked, and only that one counts where all
    categories are taken together.
    """
    months = dim_date.select("DateKey", F.col("Year").cast("string").alias("_year"), year_month_label("Year", "Month").alias("_month"))
    by_order = (
        fact.join(dim_product.select("ProductKey", "Category"), "ProductKey", "left")
        .groupBy("SalesOrderID", "DateKey", "CustomerKey", "TerritoryKey", "Category")
        .agg(exact_sum("LineTotal").alias("_rev"), F.sum("OrderQty").alias("_units"))
    )
    first = F.row_number().over(Window.partitionBy("SalesOrderID").orderBy("Category")) == 1
    by_customer = (
        by_order.withColumn("_first", first.cast("int"))
        .join(F.broadcast(months), "DateKey", "left")
        .groupBy("CustomerKey", "_year", "_month", "TerritoryKey", "Category")
        .agg(
            F.sum("_rev").alias("_rev"),
            F.sum("_units").alias("_units"),
            F.count(F.lit(1)).alias("_orders"),
            F.sum("_first").alias("_first"),
        )
    )
    grouped = (
        by_customer.withColumn("Period", F.explode(F.array("_month", "_year", F.lit("All"))))
        .withColumn("_t", _one_or_all("TerritoryKey", "key"))
        .withColumn("_c", _one_or_all("Category", "name"))
        .select(
            "Period",
            F.col("_t.all").alias("AllTerritories"),
            F.col("_t.key").alias("TerritoryKey"),
            F.col("_c.all").alias("AllCategories"),
            F.col("_c.name").alias("Category"),
            "CustomerKey",
            "_rev",
            "_units",
            F.when(F.col("_c.all"), F.col("_first")).otherwise(F.col("_orders")).alias("_orders"),
        )
    )
    group = ["Period", "AllTerritories", "TerritoryKey", "AllCategories", "Category"]
    sums = [F.sum(c).alias(c) for c in ("_rev", "_units", "_orders")]
    totals = grouped.groupBy(*group, "CustomerKey").agg(*sums).groupBy(*group).agg(*sums, F.count("CustomerKey").alias("Customers"))
    return totals.join(dim_territory.select("TerritoryKey", "Territory"), "TerritoryKey", "left").select(
        "Period",
        "AllTerritories",
        "TerritoryKey",
        "Territory",
        "AllCategories",
        "Category",
        to_double("_rev").alias("Revenue"),
        F.col("_units").alias("Units"),
        F.col("_orders").alias("Orders"),
        "Customers",
    )

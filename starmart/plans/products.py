"""Product analytics: monthly best sellers, margins, discounts and market baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import as_money, exact_sum, ratio_percent, to_double
from starmart.operators.conform import clean_entity
from starmart.operators.dedup import latest_rows
from starmart.specs import PRODUCT


def top_products_by_month(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame, n: int = 10) -> DataFrame:
    """Products whose dense revenue rank in their month is at most ``n`` (ties kept).

    Revenue is ranked as an exact decimal. The rank filter sits directly above
    the window, which lets Spark insert a partial ``WindowGroupLimit`` so each
    task keeps only the top ranks of a month before the shuffle.
    """
    dated = fact.join(F.broadcast(dim_date.select("DateKey", "Year", "Month")), "DateKey", "inner")
    monthly = dated.groupBy("Year", "Month", "ProductKey").agg(exact_sum("LineTotal").alias("Revenue"))
    named = monthly.join(dim_product.select("ProductKey", "ProductName"), "ProductKey", "inner")
    rank = F.dense_rank().over(Window.partitionBy("Year", "Month").orderBy(F.col("Revenue").desc()))
    return named.withColumn("RevenueRank", rank).where(F.col("RevenueRank") <= n).select(
        "Year",
        "Month",
        "ProductKey",
        "ProductName",
        to_double("Revenue").alias("MonthlyRevenue"),
        F.col("RevenueRank").cast("int").alias("RevenueRank"),
    )


def low_margin_products(
    fact: DataFrame, dim_product: DataFrame, min_revenue: float = 100000, max_margin: float = 20
) -> DataFrame:
    """Products with revenue above ``min_revenue`` and a rounded margin below ``max_margin``.

    The standard cost is constant per product, so sum(qty x cost) equals
    cost x sum(qty): the fact is reduced to one row per product before the join.
    """
    per_product = fact.groupBy("ProductKey").agg(
        exact_sum("LineTotal").alias("_rev"), F.sum("OrderQty").alias("_qty")
    )
    joined = per_product.join(dim_product.select("ProductKey", "ProductName", "StandardCost"), "ProductKey", "inner")
    cost = F.col("_qty").cast("decimal(20,0)") * F.col("StandardCost").cast("decimal(38,6)")
    with_cost = joined.withColumn("_cost", cost).withColumn("_profit", F.col("_rev") - F.col("_cost"))
    margin = ratio_percent(F.col("_profit"), F.col("_rev"))
    kept = with_cost.withColumn("ProfitMargin", margin).where(
        (F.col("_rev") > F.lit(min_revenue)) & (F.col("ProfitMargin") < F.lit(max_margin))
    )
    return kept.select(
        "ProductName",
        to_double("_rev").alias("TotalRevenue"),
        to_double("_cost").alias("TotalCost"),
        to_double("_profit").alias("TotalProfit"),
        "ProfitMargin",
    )


def standard_cost_periods(product: DataFrame) -> DataFrame:
    """(ProductKey, UnitCost, From, Until) of each recorded version of a product.

    A version holds from its ``ModifiedDate`` up to the next one. The first has no start, so
    that orders older than all versions take its cost; the last has no end.
    """
    key = ["ProductID", "ModifiedDate"]
    versions = latest_rows(clean_entity(PRODUCT, product), key, PRODUCT.column_names, needed=[*key, "StandardCost"])
    by_time = Window.partitionBy("ProductID").orderBy(F.col("ModifiedDate").asc_nulls_first())
    return versions.select(
        F.col("ProductID").alias("ProductKey"),
        F.col("StandardCost").alias("UnitCost"),
        F.when(F.row_number().over(by_time) > 1, F.col("ModifiedDate")).alias("From"),
        F.lead("ModifiedDate").over(by_time).alias("Until"),
    )


def category_profit_at_order_cost(
    fact: DataFrame, product_versions: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Monthly profit and margin per category, at the standard cost in force when each line was ordered.

    ``fact`` carries the orders' ``OrderDate``, and ``product_versions`` holds every version of each
    product, repeats included. Lines are summed per order time and product first: they share a
    version, so cost x sum(qty) is exact, and of dates without a time of day a best-selling product
    reaches the joins as one row each.
    """
    timed = fact.groupBy("DateKey", "OrderDate", "ProductKey").agg(exact_sum("LineTotal").alias("_rev"), F.sum("OrderQty").alias("_qty"))
    dated = timed.join(F.broadcast(dim_date.select("DateKey", "Year", "Month")), "DateKey", "inner")
    started = F.col("From").isNull() | (F.col("From") <= F.col("OrderDate"))
    running = F.col("Until").isNull() | (F.col("Until") > F.col("OrderDate"))
    costed = dated.join(standard_cost_periods(product_versions), "ProductKey", "inner").where(started & running)
    cost = F.col("_qty").cast("decimal(20,0)") * as_money("UnitCost")
    monthly = (
        costed.join(dim_product.select("ProductKey", "Category"), "ProductKey", "inner")
        .groupBy("Year", "Month", "Category")
        .agg(F.sum("_rev").alias("_rev"), F.sum(cost).alias("_cost"))
        .withColumn("_profit", F.col("_rev") - F.col("_cost"))
    )
    return monthly.select(
        "Year",
        "Month",
        "Category",
        to_double("_rev").alias("TotalRevenue"),
        to_double("_cost").alias("TotalCost"),
        to_double("_profit").alias("TotalProfit"),
        ratio_percent("_profit", "_rev").alias("ProfitMargin"),
    )


def discount_band(discount: str) -> Column:
    """The band of a discount given as a fraction; a missing discount is none."""
    d = F.coalesce(F.col(discount), F.lit(0.0))
    return (
        F.when(d <= 0, "No Discount").when(d <= 0.05, "Up to 5%").when(d <= 0.10, "Up to 10%").otherwise("Over 10%")
    )


def discount_impact(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines, revenue and discount given per year, category, discount band and special offer.

    ``fact`` carries the lines' ``SpecialOfferID``. Undiscounted lines are kept for comparison.
    """
    given = (F.col("UnitPrice") * F.col("UnitPriceDiscount") * F.col("OrderQty")).cast("decimal(38,12)")
    per_product = (
        fact.join(F.broadcast(dim_date.select("DateKey", "Year")), "DateKey", "inner")
        .groupBy("Year", "ProductKey", discount_band("UnitPriceDiscount").alias("DiscountBand"), "SpecialOfferID")
        .agg(F.count(F.lit(1)).alias("_lines"), exact_sum("LineTotal").alias("_rev"), F.sum(given).alias("_given"))
    )
    return (
        per_product.join(dim_product.select("ProductKey", "Category"), "ProductKey", "inner")
        .groupBy("Year", "Category", "DiscountBand", "SpecialOfferID")
        .agg(
            F.sum("_lines").alias("OrderLines"),
            to_double(F.sum("_rev")).alias("Revenue"),
            to_double(F.sum("_given")).alias("DiscountAmount"),
        )
    )


def order_product_counts(fact: DataFrame) -> DataFrame:
    """(SalesOrderID, ProductKey, lines) of the fact.

    This pre-aggregation bounds the pair expansion that follows: an order
    contributes at most one row per distinct product, however many lines it has.
    """
    return fact.groupBy("SalesOrderID", "ProductKey").agg(F.count(F.lit(1)).alias("lines"))


def pairs_in_orders(counts: DataFrame) -> DataFrame:
    a = counts.select("SalesOrderID", F.col("ProductKey").alias("ProductKey1"), F.col("lines").alias("n1"))
    b = counts.select("SalesOrderID", F.col("ProductKey").alias("ProductKey2"), F.col("lines").alias("n2"))
    return a.join(b, "SalesOrderID").where(F.col("ProductKey1") < F.col("ProductKey2"))


def product_pairs(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Line pairs of one order with ProductKey1 < ProductKey2, counted by product names.

    Each order is reduced to (product, lines); a product pair then stands for
    lines1 x lines2 line pairs. Pairs are summed by key first and only the
    per-key totals are mapped to names and merged, which also drops products
    that the dimension lacks.
    """
    pairs = pairs_in_orders(order_product_counts(fact))
    by_key = pairs.groupBy("ProductKey1", "ProductKey2").agg(
        F.sum(F.col("n1") * F.col("n2")).alias("_pairs")
    )
    names = dim_product.select("ProductKey", "ProductName")
    n1 = names.select(F.col("ProductKey").alias("ProductKey1"), F.col("ProductName").alias("Product1"))
    n2 = names.select(F.col("ProductKey").alias("ProductKey2"), F.col("ProductName").alias("Product2"))
    named = by_key.join(n1, "ProductKey1").join(n2, "ProductKey2")
    return named.groupBy("Product1", "Product2").agg(F.sum("_pairs").cast("long").alias("TimesPurchasedTogether"))


def product_pairs_by_order(fact: DataFrame, dim_product: DataFrame, min_orders: int = 1) -> DataFrame:
    """Market basket by key: the number of distinct orders containing both products."""
    pairs = pairs_in_orders(order_product_counts(fact))
    by_key = pairs.groupBy("ProductKey1", "ProductKey2").agg(F.count(F.lit(1)).alias("order_count"))
    kept = by_key.where(F.col("order_count") >= min_orders)
    names = dim_product.select("ProductKey", "ProductName")
    n1 = names.select(F.col("ProductKey").alias("ProductKey1"), F.col("ProductName").alias("ProductName1"))
    n2 = names.select(F.col("ProductKey").alias("ProductKey2"), F.col("ProductName").alias("ProductName2"))
    return kept.join(n1, "ProductKey1").join(n2, "ProductKey2").select(
        "ProductKey1", "ProductKey2", "ProductName1", "ProductName2", F.col("order_count").cast("long")
    )

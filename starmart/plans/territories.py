"""Territory and salesperson analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import exact_sum, growth_percent, ratio_percent, to_double


def territory_yoy_growth(fact: DataFrame, dim_territory: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Yearly revenue per territory and growth over the territory's previous year present.

    Territories join the yearly totals; one that the dimension lacks drops out whole.
    """
    dated = fact.join(F.broadcast(dim_date.select("DateKey", "Year")), "DateKey", "inner")
    yearly = dated.groupBy("TerritoryKey", "Year").agg(exact_sum("LineTotal").alias("Revenue"))
    prev = F.lag("Revenue").over(Window.partitionBy("TerritoryKey").orderBy("Year"))
    with_prev = yearly.withColumn("_prev", prev)
    return with_prev.join(dim_territory.select("TerritoryKey", "Territory"), "TerritoryKey", "inner").select(
        "Year",
        "Territory",
        to_double("Revenue").alias("TotalRevenue"),
        to_double("_prev").alias("PreviousYearRevenue"),
        growth_percent(F.col("Revenue"), F.col("_prev")).alias("YoYGrowthRate"),
    )


def salespeople_above_average(fact: DataFrame, dim_salesperson: DataFrame, dim_territory: DataFrame) -> DataFrame:
    """Salespeople whose all-time revenue in an order territory beats that territory's mean.

    The mean includes the row itself; the test ``revenue x count > total`` is
    exact on decimals. The territory is the order's, not the salesperson's.
    """
    sums = fact.groupBy("SalesPersonKey", "TerritoryKey").agg(exact_sum("LineTotal").alias("Revenue"))
    totals = sums.join(dim_salesperson.select("SalesPersonKey", "SalesPersonName"), "SalesPersonKey")
    w = Window.partitionBy("TerritoryKey")
    with_mean = totals.select(
        "*", F.sum("Revenue").over(w).alias("_tsum"), F.count(F.lit(1)).over(w).alias("_tn")
    )
    above = with_mean.where(F.col("Revenue") * F.col("_tn") > F.col("_tsum"))
    named = above.join(dim_territory.select("TerritoryKey", "Territory"), "TerritoryKey")
    return named.select(
        "SalesPersonName",
        "Territory",
        to_double("Revenue").alias("TotalRevenue"),
        (to_double("_tsum") / F.col("_tn")).alias("TerritoryAverageRevenue"),
    )


def sales_quota_attainment(fact: DataFrame, dim_salesperson: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Yearly revenue of each salesperson against the quota, ranked within the salesperson's territory.

    AttainmentPct is revenue / SalesQuota x 100 (null without a quota);
    TerritoryRank is the dense rank of revenue among salespeople of the same
    home territory in the year (salespeople without a territory rank together).
    The fact is reduced to (salesperson, year) rows before anything else, and
    the rank window partitions by (year, territory).
    """
    dated = fact.join(F.broadcast(dim_date.select("DateKey", "Year")), "DateKey", "inner")
    yearly = dated.groupBy("SalesPersonKey", "Year").agg(exact_sum("LineTotal").alias("Revenue"))
    people = dim_salesperson.select("SalesPersonKey", "SalesPersonName", "TerritoryID", "SalesQuota")
    joined = yearly.join(people, "SalesPersonKey", "inner")
    rank = F.dense_rank().over(Window.partitionBy("Year", "TerritoryID").orderBy(F.col("Revenue").desc()))
    return joined.select(
        "Year",
        "SalesPersonKey",
        "SalesPersonName",
        "TerritoryID",
        to_double("Revenue").alias("TotalRevenue"),
        "SalesQuota",
        ratio_percent(F.col("Revenue"), F.col("SalesQuota")).alias("AttainmentPct"),
        rank.cast("int").alias("TerritoryRank"),
    )

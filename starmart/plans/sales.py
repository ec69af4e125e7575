"""Time-based sales analytics over the star.

Revenue is always the exact (decimal) sum of ``LineTotal``. ``dim_date`` has at
most one row per calendar day, a bound set by the calendar, so it is broadcast;
the fact is first reduced by ``DateKey`` map-side (partial aggregation) and the
remaining month-level rows are few enough that the windows over them, which
have no partition key, cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import season, year_month_label
from starmart.functions.money import exact_sum, growth_percent, round2, to_double


def _dated(fact: DataFrame, dim_date: DataFrame, *date_cols: str) -> DataFrame:
    return fact.join(F.broadcast(dim_date.select("DateKey", *date_cols)), "DateKey", "inner")


def monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Exact revenue per (Year, Month) that has fact rows, as decimal ``Revenue``."""
    return _dated(fact, dim_date, "Year", "Month").groupBy("Year", "Month").agg(exact_sum("LineTotal").alias("Revenue"))


def monthly_sales_growth(fact: DataFrame, dim_date: DataFrame, years: int = 3) -> DataFrame:
    """Monthly revenue over the last ``years`` calendar years and growth over the previous month present.

    The year bound is a scalar subquery over ``dim_date``; filtering happens
    before the lag, so the first kept month has no previous value.
    """
    last_year = dim_date.select(F.max("Year")).scalar()
    kept_dates = dim_date.where(F.col("Year") >= last_year - (years - 1))
    monthly = monthly_revenue(fact, kept_dates)
    w = Window.orderBy("Year", "Month")
    prev = F.lag("Revenue").over(w)
    return monthly.select(
        "Year",
        "Month",
        year_month_label("Year", "Month").alias("YearMonth"),
        to_double("Revenue").alias("MonthlySales"),
        to_double(prev).alias("PreviousMonthSales"),
        growth_percent(F.col("Revenue"), prev).alias("MoMGrowthRate"),
    )


def monthly_sales_anomalies(fact: DataFrame, dim_date: DataFrame, window: int = 3) -> DataFrame:
    """Monthly revenue against the moving mean of this and the ``window - 1`` months before it.

    The spike/drop test compares ``revenue x n`` with the window's exact sum, so
    an exact tie is recognised; only the reported mean is rounded.
    """
    monthly = monthly_revenue(fact, dim_date)
    frame = Window.orderBy("Year", "Month").rowsBetween(-(window - 1), Window.currentRow)
    with_frame = monthly.select(
        "Year",
        "Month",
        "Revenue",
        F.sum("Revenue").over(frame).alias("_wsum"),
        F.count(F.lit(1)).over(frame).alias("_wn"),
    )
    scaled = F.col("Revenue") * F.col("_wn")
    return with_frame.select(
        "Year",
        "Month",
        year_month_label("Year", "Month").alias("YearMonth"),
        to_double("Revenue").alias("MonthlySales"),
        round2(to_double("_wsum") / F.col("_wn")).alias("MovingAverage"),
        F.when(scaled > F.col("_wsum"), "Sales Spike")
        .when(scaled < F.col("_wsum"), "Sales Drop")
        .otherwise("Normal")
        .alias("SalesTrend"),
    )


def sales_by_weekday_season(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue by English weekday name and meteorological season of the order date."""
    dated = _dated(fact, dim_date, "Month", "WeekDay")
    return (
        dated.groupBy("WeekDay", season("Month").alias("Season"))
        .agg(exact_sum("LineTotal").alias("Revenue"))
        .select("WeekDay", "Season", to_double("Revenue").alias("TotalSales"))
    )


def category_revenue_share(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per (Year, Category) and its share of the year; null Category is its own group.

    The fact is summed per (Year, ProductKey) before the product join. Partial
    aggregation absorbs a product that is on a large share of all lines, and the join
    then sees one row per product and year.
    """
    per_product = _dated(fact, dim_date, "Year").groupBy("Year", "ProductKey").agg(exact_sum("LineTotal").alias("_rev"))
    joined = per_product.join(dim_product.select("ProductKey", "Category"), "ProductKey", "inner")
    yearly = joined.groupBy("Year", "Category").agg(F.sum("_rev").alias("Revenue"))
    year_total = F.sum("Revenue").over(Window.partitionBy("Year"))
    return yearly.select(
        "Year",
        "Category",
        to_double("Revenue").alias("TotalRevenue"),
        F.when(year_total == 0, F.lit(None).cast("double"))
        .otherwise(round2(to_double("Revenue") / to_double(year_total) * 100))
        .alias("RevenuePercentage"),
    )


def approx_monthly_active_customers(fact: DataFrame, dim_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative s.d. ``rsd``).

    Each task keeps a fixed-size sketch per month, so memory does not grow with
    the number of customers, and sketches merge in the shuffle.
    """
    dated = _dated(fact, dim_date, "Year", "Month")
    return dated.groupBy("Year", "Month").agg(
        F.approx_count_distinct("CustomerKey", rsd).cast("double").alias("ActiveCustomers")
    )

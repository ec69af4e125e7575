"""Customer analytics: lifetime value, inactivity, churn, purchase intervals,
yearly quartile progression and RFM segmentation.

Plans aggregate the fact by customer before they touch ``dim_customer`` (its
keys are unique), so the name lookup joins one row per customer instead of one
per line. Aggregations by customer use partial (map-side) aggregation, which
absorbs a customer that holds a large share of all orders. Orderings over all
customers use the distributed operators of ``starmart.operators.ranking``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import key_to_date
from starmart.functions.money import exact_sum, ratio_percent, round2, to_double
from starmart.operators.ranking import ntile, running_sum

HIGH_RISK_DAYS = 365
MEDIUM_RISK_DAYS = 180


def _names(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("CustomerKey", "CustomerName")


def per_customer_orders(fact: DataFrame) -> DataFrame:
    """(CustomerKey, _orders, _last_key, _monetary): distinct orders, latest DateKey and exact revenue.

    Two aggregation levels instead of ``count_distinct``: first per (customer,
    order), then per customer. Both combine map-side, so no row is expanded
    and a customer holding a large share of all orders costs one partial row
    per task at each level.
    """
    per_order = fact.groupBy("CustomerKey", "SalesOrderID").agg(
        F.max("DateKey").alias("_order_key"), exact_sum("LineTotal").alias("_order_revenue")
    )
    return per_order.groupBy("CustomerKey").agg(
        F.count(F.col("SalesOrderID")).alias("_orders"),
        F.max("_order_key").alias("_last_key"),
        F.sum("_order_revenue").alias("_monetary"),
    )


def _anchor_date(dim_date: DataFrame):
    """The calendar date of the latest order date, as a scalar subquery column."""
    return dim_date.select(F.to_date(F.max("OrderDate"))).scalar()


def lifetime_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """(CustomerKey, CustomerName, Revenue) for customers with fact rows, exact decimal revenue."""
    per_customer = fact.where(F.col("CustomerKey").isNotNull()).groupBy("CustomerKey").agg(
        exact_sum("LineTotal").alias("Revenue")
    )
    return per_customer.join(_names(dim_customer), "CustomerKey", "inner")


def _clv_order():
    """Revenue descending, then CustomerKey ascending: a total order over customers."""
    return [F.col("Revenue").desc(), F.col("CustomerKey").asc()]


def customer_lifetime_value(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every buying customer's revenue, share of all revenue and running share.

    The running share follows revenue descending, then CustomerKey ascending.
    The running sum is distributed, and the grand total comes from its range sums.
    """
    ranked = running_sum(lifetime_revenue(fact, dim_customer), "Revenue", "CustomerKey", "_cum", "_total")
    total = F.col("_total")
    return ranked.select(
        "CustomerKey",
        "CustomerName",
        to_double("Revenue").alias("LifetimeRevenue"),
        ratio_percent(F.col("Revenue"), total).alias("RevenuePercentage"),
        ratio_percent(F.col("_cum"), total).alias("CumulativeRevenuePercentage"),
    )


def top_customers_lifetime_value(fact: DataFrame, dim_customer: DataFrame, top: int = 20) -> DataFrame:
    """The first ``top`` rows of :func:`customer_lifetime_value`, in its order.

    Only the top rows are ranked: a distributed top-k (``TakeOrderedAndProject``)
    picks them, and the running sum over at most ``top`` rows is then trivial.
    Shares stay relative to the revenue of all customers.
    """
    per_customer = lifetime_revenue(fact, dim_customer)
    total = per_customer.select(F.sum("Revenue")).scalar()
    top_rows = per_customer.orderBy(*_clv_order()).limit(top)
    cum = F.sum("Revenue").over(Window.orderBy(*_clv_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return top_rows.select(
        "CustomerKey",
        "CustomerName",
        to_double("Revenue").alias("LifetimeRevenue"),
        ratio_percent(F.col("Revenue"), total).alias("RevenuePercentage"),
        ratio_percent(cum, total).alias("CumulativeRevenuePercentage"),
    ).orderBy(F.col("LifetimeRevenue").desc(), "CustomerKey")


def inactive_customers(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, months: int = 12) -> DataFrame:
    """Customers with purchases, none of them on or after the anchor minus ``months`` months.

    One ``max`` per customer replaces the EXISTS / NOT EXISTS pair: a customer
    qualifies when its latest purchase date is before the cutoff. ``add_months``
    moves a day past the month's end to the last day of the month.
    """
    cutoff = F.add_months(_anchor_date(dim_date), -months)
    last = (
        fact.where(F.col("CustomerKey").isNotNull())
        .groupBy("CustomerKey")
        .agg(F.max(key_to_date("DateKey")).alias("_last"))
    )
    idle = last.where(F.col("_last").isNull() | (F.col("_last") < cutoff))
    return idle.join(_names(dim_customer), "CustomerKey", "inner").select("CustomerKey", "CustomerName")


def customer_churn_risk(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    high: int = HIGH_RISK_DAYS,
    medium: int = MEDIUM_RISK_DAYS,
) -> DataFrame:
    """Distinct orders, last purchase, days since it and a recency-based risk label per customer."""
    anchor = _anchor_date(dim_date)
    dated = fact.join(F.broadcast(dim_date.select("DateKey")), "DateKey", "left_semi")
    per_customer = per_customer_orders(dated).select(
        "CustomerKey", F.col("_orders").alias("PurchaseFrequency"), "_last_key"
    )
    days = F.datediff(anchor, F.col("LastPurchaseDate"))
    out = per_customer.join(_names(dim_customer), "CustomerKey", "inner").select(
        "CustomerKey",
        "CustomerName",
        "PurchaseFrequency",
        key_to_date("_last_key").alias("LastPurchaseDate"),
    )
    out = out.withColumn("DaysSinceLastPurchase", days.cast("int"))
    return out.withColumn(
        "ChurnRisk",
        F.when(F.col("DaysSinceLastPurchase") > high, "High Risk")
        .when(F.col("DaysSinceLastPurchase") > medium, "Medium Risk")
        .otherwise("Low Risk"),
    )


def purchase_interval_by_segment(
    fact: DataFrame, dim_date: DataFrame, high: float = 10000, medium: float = 5000
) -> DataFrame:
    """Mean day gap between consecutive purchases, pooled per lifetime-value segment.

    Purchases are the distinct (customer, date, LineTotal) triples. Sorted by
    date, a customer's gaps telescope: their sum is last date minus first date
    and their number is triples minus one. So the pooled mean needs only one
    aggregate per customer - no per-customer window, and no single task has to
    sort the purchases of a customer that holds a third of all orders.
    """
    dated = fact.join(F.broadcast(dim_date.select("DateKey")), "DateKey", "inner")
    triples = dated.select("CustomerKey", key_to_date("DateKey").alias("_d"), "LineTotal").distinct()
    per_customer = triples.groupBy("CustomerKey").agg(
        exact_sum("LineTotal").alias("_value"),
        F.datediff(F.max("_d"), F.min("_d")).alias("_gap_days"),
        (F.count(F.lit(1)) - 1).alias("_gaps"),
    )
    segment = (
        F.when(F.col("_value") >= F.lit(high), "High Value")
        .when(F.col("_value") >= F.lit(medium), "Medium Value")
        .otherwise("Low Value")
    )
    pooled = per_customer.groupBy(segment.alias("CustomerSegment")).agg(
        F.sum("_gap_days").alias("_days"), F.sum("_gaps").alias("_n")
    )
    return pooled.where(F.col("_n") > 0).select(
        "CustomerSegment", round2(F.col("_days").cast("double") / F.col("_n")).alias("AvgDaysBetweenPurchases")
    )


def customer_segment_progression(
    fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, tiles: int = 4
) -> DataFrame:
    """Customers whose yearly revenue tile rose over their previous active year.

    Tiles are NTILE(tiles) within each year by revenue then CustomerKey,
    computed with the distributed NTILE. The previous tile comes from a window
    per customer, whose partitions hold one row per active year.
    """
    dated = fact.join(F.broadcast(dim_date.select("DateKey", "Year")), "DateKey", "inner")
    yearly = dated.groupBy("Year", "CustomerKey").agg(exact_sum("LineTotal").alias("Revenue"))
    known = yearly.join(dim_customer.select("CustomerKey"), "CustomerKey", "left_semi")
    tiled = ntile(known, tiles, "Revenue", "CustomerKey", ["Year"], "CustomerSegment")
    prev = F.lag("CustomerSegment").over(Window.partitionBy("CustomerKey").orderBy("Year"))
    moved = tiled.withColumn("PreviousSegment", prev).where(
        F.col("PreviousSegment").isNotNull() & (F.col("CustomerSegment") > F.col("PreviousSegment"))
    )
    return moved.join(_names(dim_customer), "CustomerKey", "inner").select(
        "Year", "CustomerName", "PreviousSegment", "CustomerSegment", to_double("Revenue").alias("TotalRevenue")
    )


def _recency(as_of):
    """Days from the customer's latest order date to ``as_of``, by default today."""
    as_of_col = F.current_date() if as_of is None else F.lit(_as_date(as_of))
    return F.datediff(as_of_col, key_to_date("_last_key")).cast("int")


def rfm_values(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, as_of=None) -> DataFrame:
    """Recency (days from the latest order date to ``as_of``), Frequency, Monetary per customer."""
    dated = fact.join(F.broadcast(dim_date.select("DateKey")), "DateKey", "inner")
    per_customer = per_customer_orders(dated).select(
        "CustomerKey", "_last_key", F.col("_orders").alias("Frequency"), "_monetary"
    )
    joined = per_customer.join(_names(dim_customer), "CustomerKey", "inner")
    return joined.select(
        "CustomerKey",
        "CustomerName",
        _recency(as_of).alias("Recency"),
        "Frequency",
        "_monetary",
        "_last_key",
    )


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def rfm_segment(r, f, m):
    """The named segment of an (R, F, M) score triple; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((m >= 4) & (f >= 3), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost Customers")
        .otherwise("Potential Customers")
    )


def _rfm_output(scored: DataFrame) -> DataFrame:
    r, f, m = F.col("RecencyScore"), F.col("FrequencyScore"), F.col("MonetaryScore")
    return scored.select(
        "CustomerKey",
        "CustomerName",
        "Recency",
        "Frequency",
        to_double("_monetary").alias("Monetary"),
        "RecencyScore",
        "FrequencyScore",
        "MonetaryScore",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("RFMScore"),
        rfm_segment(r, f, m).alias("CustomerSegment"),
    )


def _measures(values: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per customer and measure, with the value that the measure's score orders by.

    The latest purchase counts in days before the last order date, negative, which gives the
    same order as Recency descending and does not depend on ``as_of``.
    """
    days = -F.datediff(_anchor_date(dim_date), key_to_date("_last_key"))
    row = lambda name, value, whole: F.struct(
        F.lit(name).alias("_measure"), value.cast("decimal(38,6)").alias("_value"), F.lit(whole).alias("_whole")
    )
    rows = F.array(row("Recency", days, True), row("Frequency", F.col("Frequency"), True), row("Monetary", F.col("_monetary"), False))
    return values.select("CustomerKey", "CustomerName", "_last_key", F.inline(rows))


def _scored(scores: DataFrame, as_of) -> DataFrame:
    """One row per customer again, from a score (``_score``) per measure."""
    of = lambda name, column: F.max(F.when(F.col("_measure") == name, F.col(column)))
    customers = scores.groupBy("CustomerKey").agg(
        F.max("CustomerName").alias("CustomerName"),
        F.max("_last_key").alias("_last_key"),
        of("Frequency", "_value").cast("long").alias("Frequency"),
        of("Monetary", "_value").alias("_monetary"),
        *(of(name, "_score").alias(f"{name}Score") for name in ("Recency", "Frequency", "Monetary")),
    )
    return _rfm_output(customers.withColumn("Recency", _recency(as_of)))


def rfm_segmentation(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, as_of=None) -> DataFrame:
    """Exact quintile scores on recency, frequency and monetary value, and the named segment.

    Scores order by latest purchase, Frequency and Monetary, each then CustomerKey. All three
    NTILE(5) are taken in one distributed pass over a row per customer and measure.
    """
    measures = _measures(rfm_values(fact, dim_customer, dim_date, as_of), dim_date)
    return _scored(ntile(measures, 5, "_value", "CustomerKey", ["_measure"], "_score", F.col("_whole")), as_of)


#: Keys kept of the customers whose value is a cut value, to cut between them.
KEY_POINTS = 1000


def rfm_segmentation_approx(
    fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, as_of=None, accuracy: int = 10000
) -> DataFrame:
    """RFM scores from approximate quintile cut points, without ordering the customers.

    A cut point is a pair of value and CustomerKey. Sketches of bounded size give the value at each
    fifth. Counting the customers below that value and at it says how many of the latter
    belong to the lower score; a sketch of their keys turns that share into a key.
    """
    measures = _measures(rfm_values(fact, dim_customer, dim_date, as_of), dim_date)
    number = F.col("_value").cast("double")
    fifths = F.array(*(F.lit(i / 5) for i in range(1, 5)))
    values = measures.groupBy("_measure").agg(F.percentile_approx(number, fifths, accuracy).alias("_at"), F.count(F.lit(1)).alias("_n"))
    values = values.select(F.col("_measure").alias("_of"), "_n", F.posexplode("_at").alias("_cut", "_at"))
    points = F.array(*(F.lit(i / KEY_POINTS) for i in range(KEY_POINTS + 1)))
    same = number == F.col("_at")
    # At most four cuts for each of three measures.
    keys = (
        measures.join(F.broadcast(values), F.col("_measure") == F.col("_of"))
        .groupBy("_of", "_cut", "_at", "_n")
        .agg(
            F.count_if(number < F.col("_at")).alias("_below"),
            F.count_if(same).alias("_same"),
            F.percentile_approx(F.when(same, F.col("CustomerKey")), points, accuracy).alias("_keys"),
        )
    )
    share = (F.ceil(F.col("_n") * (F.col("_cut") + 1) / 5) - F.col("_below")) / F.col("_same")
    point = F.round(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * KEY_POINTS).cast("int")
    cut = F.struct(F.col("_at"), F.when(share <= 0, F.lit(-(2**63))).otherwise(F.get("_keys", point)).alias("key"))
    cuts = keys.groupBy("_of").agg(F.collect_list(cut).alias("_cuts"))
    passed = F.filter("_cuts", lambda c: (number > c["_at"]) | ((number == c["_at"]) & (F.col("CustomerKey") > c["key"])))
    scores = measures.join(F.broadcast(cuts), F.col("_measure") == F.col("_of")).withColumn("_score", F.size(passed) + 1)
    return _scored(scores, as_of)


def customer_cohort_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again in each later month.

    A customer's cohort is the calendar month of its first purchase. For each
    cohort and each month offset with purchases, ActiveCustomers counts the
    cohort's customers buying in that month and RetentionPct relates it to the
    cohort size. Purchases are first reduced to distinct (customer, month)
    pairs, so a customer with many orders contributes one row per month; the
    cohort of each customer is one aggregate, and the join on CustomerKey
    pairs each customer's months with its single cohort row.
    """
    dated = fact.where(F.col("CustomerKey").isNotNull()).join(
        F.broadcast(dim_date.select("DateKey", "Year", "Month")), "DateKey", "inner"
    )
    months = dated.select("CustomerKey", (F.col("Year") * 12 + F.col("Month") - 1).alias("_m")).distinct()
    cohorts = months.groupBy("CustomerKey").agg(F.min("_m").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("CohortCustomers"))
    active = (
        months.join(cohorts, "CustomerKey")
        .groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("MonthsSinceFirst"))
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"))
    )
    out = active.join(sizes, "_cohort")
    year, month = F.floor(F.col("_cohort") / 12).cast("int"), (F.col("_cohort") % 12 + 1).cast("int")
    return out.select(
        F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")).alias("CohortMonth"),
        F.col("MonthsSinceFirst").cast("int").alias("MonthsSinceFirst"),
        "CohortCustomers",
        "ActiveCustomers",
        ratio_percent(F.col("ActiveCustomers"), F.col("CohortCustomers")).alias("RetentionPct"),
    )

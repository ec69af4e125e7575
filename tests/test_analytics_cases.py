"""Hand-computed boundary cases of the analytics, on tiny made-up stars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans import customers, products, sales, territories
from tests import ministar

D = dt.date


def test_monthly_growth_filters_years_before_lag(spark):
    lines = [
        {"date": D(2020, 12, 5), "amount": 50},
        {"date": D(2021, 1, 5), "amount": 100},
        {"date": D(2021, 3, 5), "amount": 150},
        {"date": D(2023, 1, 5), "amount": 75},
    ]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    out = sales.monthly_sales_growth(f, d).orderBy("Year", "Month").collect()
    assert [(r.YearMonth, r.MoMGrowthRate) for r in out] == [("2021-01", None), ("2021-03", 50.0), ("2023-01", -50.0)]
    assert out[0].PreviousMonthSales is None and out[1].PreviousMonthSales == 100.0


def test_category_share_keeps_null_category(spark):
    f = ministar.fact(spark, [{"date": D(2022, 5, 1), "amount": 75, "product": 1},
                              {"date": D(2022, 5, 1), "amount": 25, "product": 2}])
    p = ministar.dim_product(spark, [(1, "A", "Bikes", 1.0), (2, "B", None, 1.0)])
    d = ministar.dim_date(spark, [D(2022, 5, 1)])
    out = {r.Category: r.RevenuePercentage for r in sales.category_revenue_share(f, p, d).collect()}
    assert out == {"Bikes": 75.0, None: 25.0}


def test_lifetime_value_shares_and_running_share(spark):
    f = ministar.fact(spark, [{"date": D(2022, 1, 1), "amount": a, "customer": c} for c, a in [(1, 50), (2, 30), (3, 20)]])
    c = ministar.dim_customer(spark, [1, 2, 3])
    out = customers.customer_lifetime_value(f, c).orderBy(F.desc("LifetimeRevenue")).collect()
    assert [(r.RevenuePercentage, r.CumulativeRevenuePercentage) for r in out] == [(50.0, 50.0), (30.0, 80.0), (20.0, 100.0)]
    top = customers.top_customers_lifetime_value(f, c, top=2).collect()
    assert [(r.CustomerKey, r.RevenuePercentage, r.CumulativeRevenuePercentage) for r in top] == [(1, 50.0, 50.0), (2, 30.0, 80.0)]


def test_running_share_ties_break_by_key(spark):
    f = ministar.fact(spark, [{"date": D(2022, 1, 1), "amount": 10, "customer": k} for k in (4, 2, 3, 1)])
    c = ministar.dim_customer(spark, [1, 2, 3, 4])
    out = customers.customer_lifetime_value(f, c).collect()
    assert sorted((r.CustomerKey, r.CumulativeRevenuePercentage) for r in out) == [(1, 25.0), (2, 50.0), (3, 75.0), (4, 100.0)]


def test_inactive_customers_cutoff_is_inclusive(spark):
    lines = [
        {"date": D(2022, 6, 30), "amount": 1, "customer": 1},
        {"date": D(2022, 6, 29), "amount": 1, "customer": 2},
        {"date": D(2023, 6, 30), "amount": 1, "customer": 4},
    ]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    c = ministar.dim_customer(spark, [1, 2, 3, 4])
    assert [r.CustomerKey for r in customers.inactive_customers(f, c, d).collect()] == [2]


def test_inactive_customers_leap_day_anchor(spark):
    lines = [{"date": D(2024, 2, 29), "amount": 1, "customer": 9}, {"date": D(2023, 2, 28), "amount": 1, "customer": 1},
             {"date": D(2023, 2, 27), "amount": 1, "customer": 2}]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    c = ministar.dim_customer(spark, [1, 2, 9])
    assert [r.CustomerKey for r in customers.inactive_customers(f, c, d).collect()] == [2]


def test_top_products_keeps_ties(spark):
    amounts = [100, 100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 5]
    f = ministar.fact(spark, [{"date": D(2022, 3, 1), "amount": a, "product": i + 1} for i, a in enumerate(amounts)])
    p = ministar.dim_product(spark, [(i + 1, f"P{i + 1}", None, 1.0) for i in range(len(amounts))])
    d = ministar.dim_date(spark, [D(2022, 3, 1)])
    out = products.top_products_by_month(f, p, d).collect()
    assert len(out) == 11
    assert 12 not in {r.ProductKey for r in out}
    assert {r.RevenueRank for r in out if r.MonthlyRevenue == 100.0} == {1}


def test_product_pairs_count_line_pairs(spark):
    f = ministar.fact(spark, [{"date": D(2022, 1, 1), "amount": 1, "order": 7, "product": p} for p in (1, 1, 2)])
    p = ministar.dim_product(spark, [(1, "P1", None, 1.0), (2, "P2", None, 1.0)])
    assert [tuple(r) for r in products.product_pairs(f, p).collect()] == [("P1", "P2", 2)]
    by_order = products.product_pairs_by_order(f, p).collect()
    assert [(r.ProductKey1, r.ProductKey2, r.order_count) for r in by_order] == [(1, 2, 1)]


def test_product_pairs_merge_shared_names(spark):
    lines = [{"date": D(2022, 1, 1), "amount": 1, "order": 1, "product": p} for p in (1, 2, 3)]
    f = ministar.fact(spark, lines)
    p = ministar.dim_product(spark, [(1, "Same", None, 1.0), (2, "Same", None, 1.0), (3, "Other", None, 1.0)])
    out = sorted(tuple(r) for r in products.product_pairs(f, p).collect())
    assert out == [("Same", "Other", 2), ("Same", "Same", 1)]


def test_territory_growth_skips_missing_years(spark):
    lines = [{"date": D(2020, 1, 1), "amount": 100, "territory": 1}, {"date": D(2022, 1, 1), "amount": 150, "territory": 1}]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    t = spark.createDataFrame([(1, "North", "NL", "Europe")], "TerritoryKey bigint, Territory string, CountryRegionCode string, `Group` string")
    out = territories.territory_yoy_growth(f, t, d).orderBy("Year").collect()
    assert [(r.Year, r.PreviousYearRevenue, r.YoYGrowthRate) for r in out] == [(2020, None, None), (2022, 100.0, 50.0)]


def test_salespeople_above_average_strict(spark):
    lines = [{"date": D(2022, 1, 1), "amount": a, "salesperson": s, "territory": 1} for s, a in [(1, 100), (2, 200), (3, 300)]]
    lines.append({"date": D(2022, 1, 1), "amount": 500, "salesperson": 4, "territory": 2})
    f = ministar.fact(spark, lines)
    sp = spark.createDataFrame([(k, f"Rep {k}", 1, None, 0.0, 0.0, 0.0, 0.0) for k in (1, 2, 3, 4)],
                               "SalesPersonKey bigint, SalesPersonName string, TerritoryID bigint, SalesQuota double, "
                               "Bonus double, CommissionPct double, SalesYTD double, SalesLastYear double")
    t = spark.createDataFrame([(1, "North", "NL", "Europe"), (2, "South", "NL", "Europe")],
                              "TerritoryKey bigint, Territory string, CountryRegionCode string, `Group` string")
    out = [tuple(r) for r in territories.salespeople_above_average(f, sp, t).collect()]
    assert out == [("Rep 3", "North", 300.0, 200.0)]


def test_churn_risk_boundaries(spark):
    anchor = D(2024, 1, 1)
    lines = [{"date": anchor, "amount": 1, "customer": 99}]
    for cust, days in [(1, 180), (2, 181), (3, 365), (4, 366)]:
        lines.append({"date": anchor - dt.timedelta(days=days), "amount": 1, "customer": cust})
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    c = ministar.dim_customer(spark, [1, 2, 3, 4, 99])
    out = {r.CustomerKey: (r.DaysSinceLastPurchase, r.ChurnRisk) for r in customers.customer_churn_risk(f, c, d).collect()}
    assert out[1] == (180, "Low Risk") and out[2] == (181, "Medium Risk")
    assert out[3] == (365, "Medium Risk") and out[4] == (366, "High Risk")


def test_purchase_interval_collapses_same_day_equal_amounts(spark):
    day0 = D(2022, 1, 1)
    lines = [{"date": day0, "amount": a} for a in (10, 10, 20)] + [{"date": day0 + dt.timedelta(days=30), "amount": 40}]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    assert [tuple(r) for r in customers.purchase_interval_by_segment(f, d).collect()] == [("Low Value", 15.0)]


def test_purchase_interval_matches_gap_by_gap_mean(spark):
    days = [0, 3, 3, 10, 50]
    base = D(2022, 1, 1)
    lines = [{"date": base + dt.timedelta(days=x), "amount": 1000 + i, "customer": 1} for i, x in enumerate(days)]
    lines += [{"date": base + dt.timedelta(days=x), "amount": 1, "customer": 2} for x in (5, 12)]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    out = dict(tuple(r) for r in customers.purchase_interval_by_segment(f, d).collect())
    assert out == {"Medium Value": round((3 + 0 + 7 + 40) / 4, 2), "Low Value": 7.0}


def test_low_margin_rounding_boundary(spark):
    lines = [{"date": D(2022, 1, 1), "amount": rev, "product": k, "qty": 1} for k, rev in [(1, 100000), (2, 200000), (3, 200000)]]
    f = ministar.fact(spark, lines)
    p = ministar.dim_product(spark, [(1, "A", None, 99000.0), (2, "B", None, 160008.0), (3, "C", None, 170000.0)])
    assert [tuple(r) for r in products.low_margin_products(f, p).collect()] == [("C", 200000.0, 170000.0, 30000.0, 15.0)]


def test_anomaly_labels_and_exact_tie(spark):
    amounts = [(D(2022, 1, 1), 100), (D(2022, 2, 1), 200), (D(2022, 3, 1), 150), (D(2022, 4, 1), 100)]
    f = ministar.fact(spark, [{"date": d, "amount": a} for d, a in amounts])
    d = ministar.dim_date(spark, [x for x, _ in amounts])
    out = sales.monthly_sales_anomalies(f, d).orderBy("Year", "Month").collect()
    assert [(r.MovingAverage, r.SalesTrend) for r in out] == [
        (100.0, "Normal"), (150.0, "Sales Spike"), (150.0, "Normal"), (150.0, "Sales Drop")
    ]


def test_seasons(spark):
    dates = [D(2022, m, 1) for m in (2, 3, 8, 11, 12)]
    f = ministar.fact(spark, [{"date": x, "amount": x.month} for x in dates])
    d = ministar.dim_date(spark, dates)
    out = {(r.WeekDay, r.Season): r.TotalSales for r in sales.sales_by_weekday_season(f, d).collect()}
    assert out[("Tuesday", "Winter")] == 2.0 + 0  # 2022-02-01 is a Tuesday
    assert sum(out.values()) == float(sum(x.month for x in dates))
    assert {s for _, s in out} == {"Winter", "Spring", "Summer", "Autumn"}


def test_segment_progression_any_rise(spark):
    y1 = [(1, 10), (2, 20), (3, 30), (4, 40)]
    y2 = [(1, 25), (2, 20), (3, 30), (4, 40)]
    lines = [{"date": D(2021, 5, 1), "amount": a, "customer": c} for c, a in y1]
    lines += [{"date": D(2022, 5, 1), "amount": a, "customer": c} for c, a in y2]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [D(2021, 5, 1), D(2022, 5, 1)])
    c = ministar.dim_customer(spark, [1, 2, 3, 4])
    out = [tuple(r) for r in customers.customer_segment_progression(f, c, d).collect()]
    assert out == [(2022, "Customer 1", 1, 2, 25.0)]


def test_rfm_tile_sizes_and_segments(spark):
    lines = [{"date": D(2022, 1, 1 + k), "amount": 10 * k, "customer": k, "order": k} for k in range(1, 8)]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    c = ministar.dim_customer(spark, list(range(1, 8)))
    out = customers.rfm_segmentation(f, c, d, as_of=D(2022, 2, 1)).orderBy("CustomerKey").collect()
    assert [r.MonetaryScore for r in out] == [1, 1, 2, 2, 3, 4, 5]
    assert [r.Recency for r in out] == [30, 29, 28, 27, 26, 25, 24]
    assert all(r.RFMScore == f"{r.RecencyScore}{r.FrequencyScore}{r.MonetaryScore}" for r in out)


def test_rfm_segment_rules(spark):
    scores = [(4, 4, 4), (1, 3, 4), (4, 2, 5), (2, 3, 1), (2, 2, 2), (3, 3, 3)]
    df = spark.createDataFrame(scores, "r int, f int, m int")
    got = [r[0] for r in df.select(customers.rfm_segment(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == ["Champions", "Loyal Customers", "New Customers", "At Risk", "Lost Customers", "Potential Customers"]


def test_quota_attainment_and_territory_rank(spark):
    lines = [{"date": D(2022, 1, 1), "amount": a, "salesperson": s} for s, a in [(1, 150), (2, 300), (3, 300), (4, 80)]]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [D(2022, 1, 1)])
    sp = spark.createDataFrame(
        [(1, "Rep 1", 7, 200.0), (2, "Rep 2", 7, 400.0), (3, "Rep 3", 7, None), (4, "Rep 4", None, 0.0)],
        "SalesPersonKey bigint, SalesPersonName string, TerritoryID bigint, SalesQuota double",
    )
    out = {r.SalesPersonKey: (r.AttainmentPct, r.TerritoryRank) for r in territories.sales_quota_attainment(f, sp, d).collect()}
    assert out == {1: (75.0, 2), 2: (75.0, 1), 3: (None, 1), 4: (None, 1)}


def test_cohort_retention(spark):
    lines = [
        {"date": D(2022, 1, 5), "amount": 1, "customer": 1},
        {"date": D(2022, 1, 20), "amount": 1, "customer": 1},  # same month counts once
        {"date": D(2022, 3, 1), "amount": 1, "customer": 1},
        {"date": D(2022, 1, 9), "amount": 1, "customer": 2},
        {"date": D(2022, 2, 9), "amount": 1, "customer": 3},
        {"date": D(2022, 3, 9), "amount": 1, "customer": 3},
    ]
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, [x["date"] for x in lines])
    out = sorted(tuple(r) for r in customers.customer_cohort_retention(f, d).collect())
    assert out == [("2022-01", 0, 2, 2, 100.0), ("2022-01", 2, 2, 1, 50.0),
                   ("2022-02", 0, 1, 1, 100.0), ("2022-02", 1, 1, 1, 100.0)]

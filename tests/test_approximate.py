"""Approximate and clustering queries: checked against exact answers and planted structure."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import customers, sales, segments
from starmart.sources.tables import RawTables
from tests import ministar


def test_monthly_active_customers_within_five_percent(spark, data_dir):
    s = RawTables.of(spark, os.path.join(data_dir, "sf0.01")).star
    approx = sales.approx_monthly_active_customers(s.fact_sales, s.dim_date)
    exact = (
        s.fact_sales.join(s.dim_date.select("DateKey", "Year", "Month"), "DateKey")
        .groupBy("Year", "Month").agg(F.count_distinct("CustomerKey").alias("exact"))
    )
    joined = approx.join(exact, ["Year", "Month"], "full").collect()
    assert len(joined) == approx.count() == exact.count()
    assert all(abs(r.ActiveCustomers - r.exact) <= 0.05 * r.exact for r in joined)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_rfm_approx_scores_close_to_exact(spark, data_dir, folder):
    s = RawTables.of(spark, os.path.join(data_dir, folder)).star
    as_of = dt.date(2026, 1, 1)
    exact = customers.rfm_segmentation(s.fact_sales, s.dim_customer, s.dim_date, as_of)
    approx = customers.rfm_segmentation_approx(s.fact_sales, s.dim_customer, s.dim_date, as_of)
    e = {r.CustomerKey: r for r in exact.collect()}
    a = {r.CustomerKey: r for r in approx.collect()}
    assert e.keys() == a.keys()
    for score in ("RecencyScore", "FrequencyScore", "MonetaryScore"):
        apart = [abs(getattr(a[k], score) - getattr(e[k], score)) for k in e]
        assert max(apart) <= 1 and apart.count(0) >= 0.98 * len(apart), score
    assert all((a[k].Recency, a[k].Frequency, a[k].Monetary) == (e[k].Recency, e[k].Frequency, e[k].Monetary) for k in e)
    assert all(r.RFMScore == f"{r.RecencyScore}{r.FrequencyScore}{r.MonetaryScore}" for r in a.values())


def test_clusters_recover_planted_groups(spark):
    # Made-up customers in three clearly separated behaviour groups.
    lines, keys = [], []
    groups = {
        "big": (range(1, 31), 20, 5000.0, dt.date(2023, 12, 20)),
        "mid": (range(31, 61), 5, 300.0, dt.date(2023, 9, 1)),
        "low": (range(61, 91), 1, 20.0, dt.date(2021, 3, 1)),
    }
    order = 1
    for members, n_orders, amount, last in groups.values():
        for c in members:
            keys.append(c)
            for i in range(n_orders):
                lines.append({"date": last - dt.timedelta(days=i), "amount": amount * (1 + (c % 3) / 50),
                              "customer": c, "order": order})
                order += 1
    f = ministar.fact(spark, lines)
    d = ministar.dim_date(spark, sorted({x["date"] for x in lines}))
    c = ministar.dim_customer(spark, keys)
    out = segments.rfm_cluster_segments(f, c, d, k=3, as_of=dt.date(2024, 1, 1)).collect()
    cluster_of = {r.CustomerKey: (r.Cluster, r.ClusterRank) for r in out}
    for name, (members, *_rest) in groups.items():
        assert len({cluster_of[m] for m in members}) == 1, name
    assert cluster_of[1][1] == 1 and cluster_of[61][1] == 3


def test_cluster_job_is_deterministic(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = {r.CustomerKey: r.Segment for r in jobs.rfm_cluster_segments(spark, root).collect()}
    second = {r.CustomerKey: r.Segment for r in jobs.rfm_cluster_segments(spark, root).collect()}
    assert first == second and len(set(first.values())) > 1

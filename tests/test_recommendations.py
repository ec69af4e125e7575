"""Recommendations are new to the customer, complete, and follow the customer's own purchases."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from starmart import jobs
from starmart.plans.recommendations import product_recommendations
from tests.ministar import dim_customer, dim_product, fact

DAY = dt.date(2024, 1, 1)


def test_every_customer_gets_a_full_list_of_new_products(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pairs = (
        jobs.build_fact_sales(spark, root)
        .join(jobs.build_dim_customer(spark, root), "CustomerKey", "left_semi")
        .join(jobs.build_dim_product(spark, root), "ProductKey", "left_semi")
        .select("CustomerKey", "ProductKey")
        .distinct()
        .collect()
    )
    bought = defaultdict(set)
    for customer, product in pairs:
        bought[customer].add(product)
    catalogue = {p for _, p in pairs}

    lists = defaultdict(list)
    for r in jobs.product_recommendations(spark, root).orderBy("CustomerKey", "Rank").collect():
        lists[r.CustomerKey].append(r)
    for customer, own in bought.items():
        got = lists.pop(customer, [])
        assert len(got) == min(10, len(catalogue - own))
        assert [r.Rank for r in got] == list(range(1, len(got) + 1))
        assert len({r.ProductKey for r in got} - own) == len(got)
        assert all(a.Score >= b.Score for a, b in zip(got, got[1:]))
    assert not lists


def test_products_bought_together_come_before_best_sellers(spark):
    """Made-up orders: 1 goes with 2, 3 goes with 4, and 5 is the best seller of all."""
    baskets = [(1, 2)] * 3 + [(3, 4)] * 3 + [(5,)] * 9 + [(1,), (3,)]
    lines = [
        {"date": DAY, "amount": 1, "order": order, "customer": order, "product": product}
        for order, basket in enumerate(baskets, start=1)
        for product in basket
    ]
    products = dim_product(spark, [(k, f"Product {k}", "Any", 1.0) for k in range(1, 6)])
    customers = dim_customer(spark, list(range(1, len(baskets) + 1)))
    got = product_recommendations(fact(spark, lines), customers, products, n=2)
    best = {(r.CustomerKey, r.Rank): r.ProductKey for r in got.collect()}
    assert best[16, 1] == 2 and best[17, 1] == 4
    assert best[16, 2] == best[17, 2] == 5


def test_candidates_are_ranked_where_their_customers_are(spark, monkeypatch):
    """Made-up purchases: however popular a product is, its buyers' candidates are never gathered by product."""
    monkeypatch.setattr("starmart.plans.recommendations.CUSTOMERS_PER_TASK", 3)
    lines = [
        {"date": DAY, "amount": 1, "order": customer, "customer": customer, "product": product}
        for customer in range(1, 11)
        for product in (1, 2 + customer % 3)
    ]
    products = dim_product(spark, [(k, f"Product {k}", "Any", 1.0) for k in range(1, 6)])
    got = product_recommendations(fact(spark, lines), dim_customer(spark, list(range(1, 11))), products, n=2)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(CustomerKey" in plan and ", 4), REPARTITION_BY_NUM" in plan
    ranking = plan[plan.index("Window [row_number() windowspecdefinition(CustomerKey"):]
    assert "Exchange" not in ranking[: ranking.index("Union")]
    assert got.count() == 20

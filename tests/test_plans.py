"""Plan properties of the analytics: everything stays in the JVM and no join degenerates into pairs of all rows."""

from __future__ import annotations

import os
import re

import pytest

from starmart import jobs

ANALYTICS = [
    "monthly_sales_growth", "category_revenue_share", "customer_lifetime_value", "top_customers_lifetime_value",
    "inactive_customers", "top_products_by_month", "product_pairs", "product_pairs_by_order",
    "territory_yoy_growth", "salespeople_above_average", "sales_quota_attainment", "customer_churn_risk",
    "purchase_interval_by_segment", "customer_cohort_retention", "low_margin_products", "monthly_sales_anomalies",
    "sales_by_weekday_season",
    "customer_segment_progression", "rfm_segmentation", "rfm_segmentation_approx", "approx_monthly_active_customers",
]

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_and_no_all_pairs_join(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_fact_is_not_shuffled_by_product(spark, data_dir):
    plan = _plan(jobs.category_revenue_share(spark, os.path.join(data_dir, "sf0.001"))).splitlines()
    moved = [i for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\([^)]*ProductKey", line)]
    # Whatever moves by product is already summed: an aggregate feeds each such exchange.
    assert moved and all("HashAggregate" in plan[i + 1] for i in moved)


@pytest.mark.parametrize("name", ANALYTICS)
def test_wide_text_columns_are_not_read(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for column in ("Comment", "Demographics", "AdditionalContactInfo"):
        assert f"{column}#" not in plan


def test_order_lines_meet_headers_without_a_second_shuffle(spark, data_dir):
    df = jobs.build_fact_sales(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    # One exchange per side (the deduplication shuffles), none added for the join.
    assert plan.count("Exchange hashpartitioning(SalesOrderID") == 2
    assert "SortMergeJoin" in plan

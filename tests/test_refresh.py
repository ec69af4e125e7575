"""Layer refreshes end to end on the smallest tables: publish, rerun, read from another session."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.star import build_fact_sales
from starmart.plans import analytics_views, refresh
from starmart.sources.catalog import (
    Buckets,
    Layers,
    ensure_database,
    overwrite_table,
    switch_to,
    table_buckets,
    table_folder,
    write_version,
)
from starmart.sources.tables import RawTables
from starmart.specs import ENTITIES

LAYERS = Layers(bronze="t_bronze", silver="t_silver", gold="t_gold")


@pytest.fixture(scope="module")
def published(spark, data_dir):
    rt = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    silver = dict(tuple(r) for r in refresh.silver_refresh(spark, rt.raw, LAYERS).collect())
    gold = dict(tuple(r) for r in refresh.gold_refresh(spark, refresh.published(spark, LAYERS.silver), LAYERS).collect())
    return rt, silver, gold


def test_silver_counts_equal_conformed(published):
    rt, silver, _ = published
    assert silver == {name: rt.conformed(name).count() for name in ENTITIES}


def test_gold_counts_equal_star(published):
    rt, _, gold = published
    assert gold == {name: df.count() for name, df in rt.star.tables().items()}


def test_rerun_publishes_identical_rows_and_keeps_old_versions(spark, published):
    before = spark.table(f"{LAYERS.silver}.person").drop("_silver_processed_at")
    before_rows = before.collect()
    rt, _, _ = published
    refresh.silver_refresh(spark, rt.raw, LAYERS).collect()
    after = spark.table(f"{LAYERS.silver}.person").drop("_silver_processed_at")
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before_rows))
    folder = table_folder(spark, f"{LAYERS.silver}.person").replace("file:", "")
    assert len([v for v in os.listdir(folder) if v.startswith("v")]) >= 2


def sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_views_equal_the_jobs_in_a_new_session(spark, published, data_dir):
    counts = dict(tuple(r) for r in refresh.publish_analytics_views(spark, LAYERS).collect())
    assert set(counts) == set(analytics_views.VIEWS) and len(counts) == 16
    other = spark.newSession()
    for name in counts:
        view, job = other.table(f"{LAYERS.gold}.{name}"), getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
        assert view.dtypes == job.dtypes, name
        rows = sorted_rows(view)
        assert rows == sorted_rows(job) and len(rows) == counts[name], name
        assert spark.catalog.getTable(f"{LAYERS.gold}.{name}").tableType == "VIEW"


def test_layer_summary_lists_published_tables(spark, published):
    summary = {(r.layer, r.table_name) for r in refresh.layer_summary(spark, ("silver", "gold"), LAYERS).collect()}
    assert {t for layer, t in summary if layer == "silver"} == set(ENTITIES)
    assert {t for layer, t in summary if layer == "gold"} == set(refresh.STAR_TABLES)


def test_views_follow_a_gold_refresh(spark, data_dir):
    """Views show new gold tables without being created again."""
    layers = Layers(silver="v_silver", gold="v_gold")
    first, second = (RawTables(spark, os.path.join(data_dir, name)) for name in ("sf0.001", "sf0.01"))
    refresh.gold_refresh(spark, first.conformed, layers)
    refresh.publish_analytics_views(spark, layers)
    refresh.gold_refresh(spark, second.conformed, layers)
    for name in ("customer_lifetime_value", "customer_segment_progression", "rfm_segmentation", "product_pairs"):
        job = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
        assert sorted_rows(spark.table(f"{layers.gold}.{name}")) == sorted_rows(job), name


def shuffles(df) -> int:
    """How many times the plan moves rows between tasks."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_order_tables_join_without_a_shuffle(spark, published, data_dir):
    silver, gold = (refresh.published(spark, name) for name in (LAYERS.silver, LAYERS.gold))
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = build_fact_sales(silver("sales_order_detail"), silver("sales_order_header"))
        assert shuffles(fact) == 0
        assert sorted_rows(fact) == sorted_rows(gold("fact_sales"))
        lines = gold("fact_sales").select("SalesOrderID", "ProductKey")
        assert shuffles(lines.join(lines.withColumnRenamed("ProductKey", "other"), "SalesOrderID")) == 0
        raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
        assert shuffles(build_fact_sales(raw.raw("sales_order_detail"), raw.raw("sales_order_header"))) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)


def test_another_number_of_buckets(spark):
    """A table follows when its buckets change, appear or go."""
    ensure_database(spark, "bucketed")
    for count in (None, 3, 3, 5, None):
        buckets = Buckets("id", count) if count else None
        version = write_version(spark.range(100), "bucketed.numbers", buckets=buckets)
        switch_to(spark, version)
        assert table_buckets(spark, "bucketed.numbers") == buckets
        assert spark.table("bucketed.numbers").groupBy("id").count().count() == version.rows == 100
    assert not [t for t in spark.catalog.listTables("default") if t.name.startswith("written_")]


def test_failed_write_leaves_all_tables_as_they_were(spark, data_dir):
    layers = Layers(gold="f_gold")
    rt = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    before = dict(tuple(r) for r in refresh.gold_refresh(spark, rt.conformed, layers).collect())

    def broken(name):
        rows = RawTables(spark, os.path.join(data_dir, "sf0.01")).conformed(name)
        return rows.withColumn("SalesQuota", F.raise_error(F.lit("lost")).cast("double")) if name == "sales_person" else rows

    def folders() -> set[str]:
        return {f"{name}/{v}" for name in refresh.STAR_TABLES for v in os.listdir(table_folder(spark, f"{layers.gold}.{name}").replace("file:", ""))}

    kept = folders()
    with pytest.raises(Exception, match="lost"):
        refresh.gold_refresh(spark, broken, layers)
    assert folders() == kept
    assert {name: spark.table(f"{layers.gold}.{name}").count() for name in refresh.STAR_TABLES} == before


def test_tables_in_a_named_catalog(spark):
    ensure_database(spark, "spark_catalog.named", "three-part names")
    table = "spark_catalog.named.numbers"
    assert [overwrite_table(spark.range(n), table) for n in (3, 5)] == [3, 5]
    assert spark.table("named.numbers").count() == 5
    overwrite_table(spark.range(2).withColumnRenamed("id", "n"), table)
    assert spark.table(table).columns == ["n"]

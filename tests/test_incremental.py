"""Batch upserts, incremental fact refresh, customer history and streams."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.operators.conform import conform
from starmart.operators.history import customer_history
from starmart.operators.star import build_fact_sales
from starmart.plans.incremental import Batch, OrderStore, batches_by_modified_month
from starmart.sources.tables import read_raw
from starmart.specs import ENTITIES
from starmart.streaming import order_lines, raw_files


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return read_raw(spark, root, "sales_order_header"), read_raw(spark, root, "sales_order_detail")


def _batches(spark, header, detail, n=4):
    """Batches by a hash of the key, so every batch mixes old and new revisions."""
    return [
        Batch(i, header.where(F.abs(F.hash("SalesOrderID", "rowguid")) % n == i),
              detail.where(F.abs(F.hash("SalesOrderDetailID", "rowguid")) % n == i))
        for i in range(n)
    ]


@pytest.mark.parametrize("compact_every", [2, 8])
def test_upserts_equal_full_conform_in_any_order_with_replays(spark, orders, scratch, compact_every):
    header, detail = orders
    batches = _batches(spark, header, detail)
    order = [3, 0, 2, 1]
    store = OrderStore(spark, tempfile.mkdtemp(dir=scratch), compact_every=compact_every)
    for i in order:
        store.upsert(batches[i])
    store.upsert(batches[2])  # a replay changes nothing
    assert _same(store.current("sales_order_header"), conform("sales_order_header", header))
    assert _same(store.current("sales_order_detail"), conform("sales_order_detail", detail))
    assert store.silver.last_committed() == 2


@pytest.mark.parametrize("compact_every", [2, 8])
def test_fact_refresh_resumes_and_matches_full_build(spark, orders, scratch, compact_every):
    header, detail = orders
    batches = _batches(spark, header, detail, 3)
    location = tempfile.mkdtemp(dir=scratch)
    block = 250 if compact_every == 2 else 100_000  # many order blocks, or one
    OrderStore(spark, location, compact_every=compact_every, order_block=block).apply(batches[:1])
    restarted = OrderStore(spark, location, compact_every=compact_every, order_block=block)  # after a stop
    restarted.apply(batches)
    assert sorted(set(restarted.silver.committed())) == [0, 1, 2]
    assert sorted(set(restarted.fact.committed())) == [0, 1, 2]
    full = build_fact_sales(conform("sales_order_detail", detail), conform("sales_order_header", header))
    assert _same(restarted.current_fact(), full)


def test_monthly_batches_cover_every_row_once(spark, orders):
    header, detail = orders
    batches = batches_by_modified_month(header, detail)
    assert [b.batch_id for b in batches] == sorted(b.batch_id for b in batches)
    assert sum(b.header.count() for b in batches) == header.count()
    assert sum(b.detail.count() for b in batches) == detail.count()


def test_customer_history_versions(spark):
    t = dt.datetime
    rows = [
        (1, 10, None, 1, " AC1 ", "g1", t(2020, 1, 1)),
        (1, 10, None, 2, "AC1", "g1", t(2021, 1, 1)),  # moved territory
        (1, 10, None, 2, "AC1", "g1", t(2021, 1, 1)),  # exact repeat
        (1, 10, None, 3, "AC1", "g0", None),  # null date is the first version
        (2, 20, None, 5, "AC2", "g2", t(2020, 6, 1)),
    ]
    df = spark.createDataFrame(
        rows, "CustomerID bigint, PersonID bigint, StoreID bigint, TerritoryID bigint, AccountNumber string, "
              "rowguid string, ModifiedDate timestamp_ntz")
    out = sorted(tuple(r) for r in customer_history(df).collect())
    assert out == [
        (1, 1, 10, None, 3, "AC1", None, t(2020, 1, 1), False),
        (1, 2, 10, None, 1, "AC1", t(2020, 1, 1), t(2021, 1, 1), False),
        (1, 3, 10, None, 2, "AC1", t(2021, 1, 1), None, True),
        (2, 1, 20, None, 5, "AC2", t(2020, 6, 1), None, True),
    ]


def test_current_history_equals_conformed_accounts(spark, data_dir):
    raw = read_raw(spark, os.path.join(data_dir, "odd"), "customer_account")
    current = customer_history(raw).where("is_current").select(
        "CustomerID", "PersonID", "StoreID", "TerritoryID", "AccountNumber")
    conformed = conform("customer_account", raw).select(
        "CustomerID", "PersonID", "StoreID", "TerritoryID", "AccountNumber")
    assert _same(current, conformed)


def test_line_stream_with_restart_equals_conform(spark, orders, scratch):
    header, detail = orders
    folder = tempfile.mkdtemp(dir=scratch)
    staging, landing = f"{folder}/staging", f"{folder}/landing"
    detail.orderBy(F.rand(3)).repartition(5).write.parquet(staging)
    parts = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    os.makedirs(landing)
    conformed_header = conform("sales_order_header", header)
    store_path, checkpoint = f"{folder}/store", f"{folder}/checkpoint"
    for wave in (parts[:2], parts[2:]):
        for p in wave:
            shutil.copy(os.path.join(staging, p), os.path.join(landing, p))
        store = order_lines.LineStore(spark, store_path, conformed_header, compact_every=3)
        order_lines.run_line_stream(spark, landing, store, checkpoint)
    store = order_lines.LineStore(spark, store_path, conformed_header)
    assert len(store.log.committed()) > 5  # micro-batches plus at least one compaction
    assert _same(store.current_lines(), conform("sales_order_detail", detail))
    fact = build_fact_sales(conform("sales_order_detail", detail), conformed_header)
    expected = fact.groupBy(F.to_date(F.to_date(F.col("DateKey").cast("string"), "yyyyMMdd")).alias("order_date")).agg(
        F.sum(F.col("LineTotal").cast("decimal(38,6)")).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"))
    assert _same(store.current_daily(), expected)


def test_raw_file_stream_rejects_wrong_field_count(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    landing = f"{folder}/landing"
    os.makedirs(landing)
    # Made-up rows: the second file has one field too few.
    with open(f"{landing}/good.csv", "w") as f:
        f.write("1,Bikes,g1,2020-01-01 00:00:00\n2,Parts,g2,2020-01-01 00:00:00\n")
    raw_files.ingest_extract_stream(spark, landing, "product_category", f"{folder}/bronze", f"{folder}/ckpt")
    with open(f"{landing}/bad.csv", "w") as f:
        f.write("3,Tools,2020-01-01 00:00:00\n")
    with pytest.raises(Exception, match="bad.csv"):
        raw_files.ingest_extract_stream(spark, landing, "product_category", f"{folder}/bronze", f"{folder}/ckpt")
    counts = {r.source_file.rsplit("/", 1)[-1]: r.row_count
              for r in raw_files.bronze_file_counts(spark, {"product_category": f"{folder}/bronze"}).collect()}
    assert counts == {"good.csv": 2}


def test_replayed_micro_batch_is_a_no_op(spark, orders, scratch):
    header, detail = orders
    store = order_lines.LineStore(spark, tempfile.mkdtemp(dir=scratch), conform("sales_order_header", header))
    first = detail.where(F.col("SalesOrderID") % 2 == 0)
    store.merge_batch(first, 0)
    lines, days = store.current_lines().collect(), store.current_daily().collect()
    store.merge_batch(first, 0)  # Spark replays a micro-batch after a crash with the same id
    assert sorted(map(tuple, store.current_lines().collect())) == sorted(map(tuple, lines))
    assert sorted(map(tuple, store.current_daily().collect())) == sorted(map(tuple, days))
    assert store.log.committed() == [0]


def test_daily_revenue_follows_revised_lines(spark, scratch):
    """Made-up lines of two orders: revised up, down and to no amount, older rows that change nothing, unknown orders."""
    t = dt.datetime
    header = spark.createDataFrame(
        [(1, t(2024, 1, 5)), (2, t(2024, 1, 6)), (3, None)], "SalesOrderID bigint, OrderDate timestamp_ntz")
    store = order_lines.LineStore(spark, tempfile.mkdtemp(dir=scratch), header, compact_every=3)
    days = (dt.date(2024, 1, 5), dt.date(2024, 1, 6))
    steps = [
        ([(1, 1, 10.1, 1), (1, 2, 0.2, 1), (3, 1, 9.0, 1), (4, 1, 9.0, 1)], [(days[0], 10.3, 2)]),
        ([(1, 1, 20.1, 3), (2, 1, None, 1)], [(days[0], 20.3, 2), (days[1], None, 1)]),
        ([(1, 1, 99.0, 2), (2, 1, 5.0, 2)], [(days[0], 20.3, 2), (days[1], 5.0, 1)]),
        ([(1, 2, None, 4), (2, 1, 4.5, 3), (2, 1, 4.5, 3)], [(days[0], 20.1, 2), (days[1], 4.5, 1)]),
    ]
    for number, (lines, expected) in enumerate(steps):
        batch = spark.createDataFrame(
            [(order, line, total, t(2024, 2, day)) for order, line, total, day in lines],
            "SalesOrderID bigint, SalesOrderDetailID bigint, LineTotal double, ModifiedDate timestamp_ntz")
        missing = [f for f in ENTITIES["sales_order_detail"].schema() if f.name not in batch.columns]
        whole = batch.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
        store.merge_batch(whole.select(*ENTITIES["sales_order_detail"].column_names), number)
        assert sorted(map(tuple, store.current_daily().collect())) == expected


def test_monthly_batches_read_only_their_month(spark, orders):
    for batch in batches_by_modified_month(*orders)[:2]:
        for rows in (batch.header, batch.detail):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "PartitionFilters: [isnotnull(_modified_month" in plan



def test_touched_orders_read_only_their_blocks(spark, orders, scratch):
    header, detail = orders
    store = OrderStore(spark, tempfile.mkdtemp(dir=scratch), order_block=100)
    for batch in _batches(spark, header, detail, 2):
        store.upsert(batch)
    keys = header.select("SalesOrderID").distinct().orderBy("SalesOrderID").limit(3)
    merged = store.merged("sales_order_header", keys)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_order_block" in plan
    expected = conform("sales_order_header", header).join(keys, "SalesOrderID", "left_semi")
    assert _same(merged, expected)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_read_in_one_scan(spark, orders, scratch):
    """However many batches came in since the last compaction, the plans stay short."""
    store = OrderStore(spark, tempfile.mkdtemp(dir=scratch))
    for batch in _batches(spark, *orders, 3):
        store.upsert(batch)
        store.refresh_fact(batch)
    for current in (store.current("sales_order_header"), store.current("sales_order_detail"), store.current_fact()):
        assert _plan(current).count("FileScan") == 1


def test_batches_applied_together_search_silver_once(spark, orders, scratch, monkeypatch):
    """Made-up rows without an order id are in every batch; most orders come in several batches."""
    header, detail = (
        rows.unionByName(rows.limit(5).withColumn("SalesOrderID", F.lit(None).cast("bigint"))) for rows in orders
    )
    first, *others = _batches(spark, header, detail, 4)
    store = OrderStore(spark, tempfile.mkdtemp(dir=scratch), order_block=250)
    store.apply([first])
    scan, searched = store.silver.scan, []

    def noted(table, schema, *limits):
        if all(limit is None for limit in limits):
            searched.append(table)
        return scan(table, schema, *limits)

    monkeypatch.setattr(store.silver, "scan", noted)
    store.apply(others)
    assert sorted(searched) == ["sales_order_detail", "sales_order_header"]
    full = build_fact_sales(conform("sales_order_detail", detail), conform("sales_order_header", header))
    assert _same(store.current_fact(), full)
    store.refresh_fact(others[0])  # a replay changes nothing
    assert _same(store.current_fact(), full)


def test_an_order_block_is_one_file(spark, orders, scratch):
    location = tempfile.mkdtemp(dir=scratch)
    store = OrderStore(spark, location, compact_every=2, order_block=50)
    for batch in _batches(spark, *orders, 2):
        store.upsert(batch)
    for table in ("sales_order_header", "sales_order_detail"):
        blocks = [files for folder, _, files in os.walk(f"{location}/silver/{table}") if "_order_block=" in folder]
        assert len(blocks) > 3
        assert all(sum(f.endswith(".parquet") for f in files) == 1 for files in blocks)


def test_merges_leave_merged_rows_alone(spark, scratch):
    """Made-up batches of one order each: every fourth one merges four rows, not all that came before."""

    def one_row(table, number):
        spec = ENTITIES[table]
        values = [F.col("id") if f.name in spec.key else F.lit(None) for f in spec.schema()]
        return spark.range(number, number + 1).select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, spec.schema())])

    location = tempfile.mkdtemp(dir=scratch)
    store = OrderStore(spark, location, compact_every=4)
    for number in range(8):
        batch = Batch(number, one_row("sales_order_header", number), one_row("sales_order_detail", number))
        store.upsert(batch)
        store.refresh_fact(batch)
    for table in ("sales_order_header", "sales_order_detail"):
        written = spark.read.parquet(f"{location}/silver/{table}").groupBy("v").count().collect()
        assert sorted(r["count"] for r in written) == [1] * 8 + [4, 4]
        assert store.current(table).count() == 8
    fact = spark.read.parquet(f"{location}/fact/fact_sales").where("_touched").groupBy("v").count().collect()
    assert sorted(r["count"] for r in fact) == [1] * 8 + [4, 4]


def test_daily_differences_read_stored_lines_once(spark, orders, scratch):
    header, detail = orders
    store = order_lines.LineStore(spark, tempfile.mkdtemp(dir=scratch), conform("sales_order_header", header))
    for number in range(3):
        store.merge_batch(detail.where(F.col("SalesOrderDetailID") % 4 == number), number)
    plan = _plan(store._differences(store.store.conformed("sales_order_detail", detail)))
    assert plan.count("daily_revenue") == 0 and plan.count("_order_block#") > 0
    assert sum("FileScan" in line and "_order_block" in line for line in plan.splitlines()) == 1

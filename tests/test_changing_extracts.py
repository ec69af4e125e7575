"""Extracts that arrive again, change or have unusual names, and values on rounding edges."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.money import round2
from starmart.operators import quality
from starmart.plans.incremental import batches_by_modified_month
from starmart.sources import files
from starmart.sources.tables import RawTables
from starmart.specs import ENTITIES


def test_files_of_any_name_are_listed_and_hashed(spark, tmp_path, monkeypatch):
    contents = {"_a.csv": b"one", ".b.csv": b"two", "c.csv": b"three", "long.csv": b"x" * 5000, "none.csv": b""}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(files, "MAX_ROW_BYTES", 1000)
    got = {r["relative_path"]: r["fingerprint"] for r in files.file_inventory(spark, str(tmp_path)).collect()}
    assert got == {name: hashlib.md5(content).hexdigest() for name, content in contents.items()}
    assert files.discover_csv_files(spark, str(tmp_path)).count() == 5
    report = files.manifest_check(spark, str(tmp_path), ["_a.csv", ".b.csv"])
    assert {r["status"] for r in report.collect()} == {"found"}


def test_a_changed_folder_is_read_again(spark, tmp_path, data_dir):
    source = spark.read.parquet(f"{data_dir}/sf0.001/customer_account.parquet")
    target = f"{tmp_path}/customer_account.parquet"
    source.limit(5).write.parquet(target)
    before = RawTables.of(spark, str(tmp_path))
    assert before is RawTables.of(spark, str(tmp_path))
    assert before.raw("customer_account").count() == 5
    source.limit(3).write.mode("append").parquet(target)
    assert RawTables.of(spark, str(tmp_path)).raw("customer_account").count() == 8


def test_another_extract_of_a_month_is_another_batch(spark, data_dir):
    header = spark.read.parquet(f"{data_dir}/sf0.001/sales_order_header.parquet").where("ModifiedDate < '2022-04-01'")
    detail = spark.read.parquet(f"{data_dir}/sf0.001/sales_order_detail.parquet").where("ModifiedDate < '2022-04-01'")
    ids = lambda h, d: [b.batch_id for b in batches_by_modified_month(h, d)]
    first = ids(header, detail)
    assert ids(header.repartition(3), detail) == first
    assert not set(ids(header.where("SalesOrderID % 2 = 0"), detail)) & set(first)


def test_rows_a_microsecond_apart_differ(spark):
    moments = [dt.datetime(2024, 1, 1, 0, 0, 0, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 2)]
    tables = {n: spark.createDataFrame([], ", ".join(f"`{c}` string" for c in s.column_names)) for n, s in ENTITIES.items()}
    row = spark.createDataFrame([(1, "Bikes", "g", m) for m in moments], "ProductCategoryID bigint, Name string, rowguid string, ModifiedDate timestamp_ntz")
    report = quality.duplicate_key_report((tables | {"product_category": row}).__getitem__)
    assert report.where("table_name = 'product_category'").first()["distinct_rows"] == 2


def test_rounding_happens_once(spark):
    values = [(1.234999996, 1.23), (1.005, 1.01), (-1.005, -1.01), (2.675, 2.68), (None, None)]
    frame = spark.createDataFrame(values, "x double, rounded double")
    assert [r[0] for r in frame.select(round2("x")).collect()] == [v[1] for v in values]


def test_a_failing_report_raises(spark, data_dir, monkeypatch):
    failing = spark.range(1).select(F.lit("made up").alias("check"), F.lit(3).alias("invalid_count"), F.lit(False).alias("passed"))
    monkeypatch.setattr(quality, "silver_quality_report", lambda _: failing)
    with pytest.raises(quality.QualityGateError):
        jobs.silver_quality_report(spark, f"{data_dir}/sf0.001")
    assert jobs.silver_quality_report(spark, f"{data_dir}/sf0.001", strict=False).count() == 1


def test_employees_are_conformed_from_text(spark, data_dir):
    employees = jobs.conform_employee(spark, f"{data_dir}/sf0.001")
    assert employees.count() == employees.select("BusinessEntityID").distinct().count() > 0
    assert dict(employees.dtypes)["VacationHours"] == "int"
    assert employees.where("Gender != upper(trim(Gender))").isEmpty()

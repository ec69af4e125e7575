"""Extracts with more missing values than before raise an alert, and the history keeps each folder once."""

from __future__ import annotations

import datetime as dt
import os

from starmart import jobs
from starmart.operators.extracts import extract_quality
from starmart.sources.catalog import Layers


def test_alert_needs_more_than_the_allowed_rise(spark):
    """Made-up codes: 2 of 100 missing, then exactly 10 points more, then far more."""
    rows = []
    for month, missing in ((1, 2), (2, 12), (3, 30)):
        codes = ["", " NULL "] + [None] * (missing - 2) + ["x"] * (100 - missing)
        rows += [(code, dt.datetime(2024, month, 5)) for code in codes]
    raw = spark.createDataFrame(rows, "Code string, ModifiedDate timestamp_ntz")
    got = extract_quality({"codes": raw}).where("column_name = 'Code'").orderBy("extract_month").collect()
    assert [(r.extract_month, r.row_count, r.missing_count, r.earlier_share, r.alert) for r in got] == [
        ("2024-01", 100, 2, None, False),
        ("2024-02", 100, 12, 0.02, False),
        ("2024-03", 100, 30, 0.07, True),
    ]


def test_measuring_again_doubles_nothing(spark, data_dir):
    layers = Layers(history="t_quality_history")
    counts = []
    for table_set in ("odd", "sf0.001", "odd"):
        jobs.extract_quality_history(spark, os.path.join(data_dir, table_set), layers=layers)
        history = spark.table("t_quality_history.extract_quality")
        counts.append(history.count())
        keys = history.select("extract_root", "table_name", "column_name", "extract_month")
        assert keys.distinct().count() == counts[-1]
    assert counts[0] < counts[1] == counts[2]

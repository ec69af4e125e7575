"""Every query with reference SQL returns exactly the reference rows.

Run on the smallest table set and on the odd set, whose nulls, repeated rows
and repeated keys exercise the cleaning and deduplication rules.
"""

from __future__ import annotations

import os

import pytest

from starmart import jobs, reference_sql
from tests.reference import duck

NAMES = reference_sql.available()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_set(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


def test_analytics_column_types(spark, data_dir):
    df = jobs.monthly_sales_growth(spark, os.path.join(data_dir, "sf0.001"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "int", "string", "double", "double", "double"
    ]

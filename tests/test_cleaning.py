"""Cleaning rules T, Ti, U, text numbers and the latest-row rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import clean_text, text_to_double, title_words, upper_code
from starmart.operators.conform import conform
from starmart.operators.dedup import latest_rows


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_null_tokens_are_exact(spark):
    df = _one_col(spark, [" a ", "", " NULL ", "None", "Null", None, "\tx ", "  "])
    assert [r[0] for r in df.select(clean_text("s")).collect()] == ["a", None, None, None, "Null", None, "\tx", None]


def test_title_case_per_space_separated_word(spark):
    df = _one_col(spark, ["anne-marie", " JOHAN ", "o'NEIL van  DYKE", "東京 tower", "élodie"])
    assert [r[0] for r in df.select(title_words("s")).collect()] == [
        "Anne-marie", "Johan", "O'neil Van  Dyke", "東京 Tower", "Élodie"
    ]


def test_upper_codes(spark):
    df = _one_col(spark, [" nl ", "us", "null"])
    assert [r[0] for r in df.select(upper_code("s")).collect()] == ["NL", "US", None]


def test_weight_text_strict_and_lenient(spark):
    ok = _one_col(spark, [" 3.1 ", "NULL", "", "12", ".5", None])
    assert [r[0] for r in ok.select(text_to_double("s")).collect()] == [3.1, None, None, 12.0, 0.5, None]
    bad = _one_col(spark, ["3.1", "heavy"])
    assert [r[0] for r in bad.select(text_to_double("s", lenient=True)).collect()] == [3.1, None]
    with pytest.raises(Exception, match="not a decimal number"):
        bad.select(text_to_double("s")).collect()


def test_latest_row_rule_order(spark):
    t = dt.datetime
    rows = [
        (1, "a", "g1", t(2020, 1, 1)),
        (1, "b", "g1", t(2021, 1, 1)),  # latest ModifiedDate wins
        (2, "a", "g1", None),
        (2, "b", "g0", t(2019, 1, 1)),  # null ModifiedDate is oldest
        (3, "a", "g2", t(2020, 1, 1)),
        (3, "z", "g1", t(2020, 1, 1)),  # tie on date: greatest rowguid wins
        (4, "a", "g1", t(2020, 1, 1)),
        (4, "b", "g1", t(2020, 1, 1)),  # full tie up to rowguid: greater value wins
        (4, None, "g1", t(2020, 1, 1)),
        (None, "x", "g1", t(2020, 1, 1)),
        (None, "y", "g1", t(2020, 1, 1)),  # a null key is one group
    ]
    df = spark.createDataFrame(rows, "k bigint, v string, rowguid string, ModifiedDate timestamp_ntz")
    out = {r.k: r.v for r in latest_rows(df, ["k"]).collect()}
    assert out == {1: "b", 2: "b", 3: "a", 4: "b", None: "y"}


def test_country_codes_clean_before_dedup(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [("NL", "Netherlands", t(2020, 1, 1)), (" nl ", "NETHERLANDS", t(2021, 1, 1)), ("pl", "poland", t(2020, 1, 1))],
        "CountryRegionCode string, Name string, ModifiedDate timestamp_ntz",
    )
    out = sorted(tuple(r)[:2] for r in conform("country_region", df).collect())
    assert out == [("NL", "Netherlands"), ("PL", "Poland")]


def test_conform_keeps_untrimmed_passthrough_columns(spark, data_dir):
    from starmart import jobs

    product = jobs.conform_product(spark, f"{data_dir}/sf0.001")
    assert product.where(F.col("ProductLine").endswith(" ")).count() > 0
    assert product.groupBy("ProductID").count().where("count > 1").count() == 0

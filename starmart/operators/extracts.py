"""Missing values of every column, extract by extract, and the columns that got worse."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.text import clean_text


def _missing(df: DataFrame, name: str) -> Column:
    value = F.col(f"`{name}`")
    return clean_text(value).isNull() if isinstance(df.schema[name].dataType, StringType) else value.isNull()


def missing_values(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, extract_month, row_count, missing_count) of one raw table.

    The rows modified in one month are one extract. All columns are counted in one pass.
    """
    columns = df.columns
    counted = df.where(F.col("ModifiedDate").isNotNull()).groupBy(F.date_format("ModifiedDate", "yyyy-MM").alias("extract_month"))
    monthly = counted.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.count_if(_missing(df, c)).alias("missing_count")) for c in columns]
        ).alias("_columns"),
    )
    return monthly.select(F.lit(name).alias("table_name"), "extract_month", "row_count", F.inline("_columns")).select(
        "table_name", "column_name", "extract_month", "row_count", "missing_count"
    )


def extract_quality(tables: dict[str, DataFrame], max_rise: float = 0.1) -> DataFrame:
    """Missing values per table, column and extract, against all earlier extracts together.

    ``alert`` is true where the share of missing values exceeds the earlier share by more than
    ``max_rise``. The shares are compared multiplied out, in whole numbers and decimals, so a
    rise of exactly ``max_rise`` raises no alert.
    """
    counts = reduce(DataFrame.unionByName, [missing_values(name, df) for name, df in tables.items()])
    earlier = (
        Window.partitionBy("table_name", "column_name").orderBy("extract_month").rowsBetween(Window.unboundedPreceding, -1)
    )
    compared = counts.withColumn("_rows", F.sum("row_count").over(earlier)).withColumn(
        "_missing", F.sum("missing_count").over(earlier)
    )
    now, all_now, before, all_before = (
        F.col(c).cast("decimal(15,0)") for c in ("missing_count", "row_count", "_missing", "_rows")
    )
    allowed = F.lit(Decimal(str(max_rise))).cast("decimal(7,6)")
    worse = now * all_before - before * all_now > all_now * all_before * allowed
    return compared.select(
        "table_name",
        "column_name",
        "extract_month",
        "row_count",
        "missing_count",
        (F.col("_missing") / F.col("_rows")).alias("earlier_share"),
        F.coalesce(worse, F.lit(False)).alias("alert"),
    )

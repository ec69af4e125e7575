"""Data-quality checks, reports, the gate that stops a publish, and audits.

A check counts offenders; a report is a small DataFrame
``(check, invalid_count, passed)`` with one row per check named
``rule:table.column``. Row-level checks of one table are fused into a single
aggregate (one scan per table, not one per check), and referential checks
aggregate the child by key before the anti join, so only distinct keys move
through the shuffle and a hot key costs one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import exact_sum, to_double
from starmart.sources.storage import ensure_checkpoint_dir
from starmart.specs import ENTITIES

REPORT_SCHEMA = "check string, invalid_count bigint, passed boolean"


class QualityGateError(RuntimeError):
    """Raised when a quality report has failing checks; lists every failure."""

    def __init__(self, failures: list[tuple[str, int]]):
        self.failures = failures
        detail = ", ".join(f"{name} = {count}" for name, count in failures)
        super().__init__(f"{len(failures)} data-quality check(s) failed: {detail}")


# -------------------------------------------------------------- primitives ---


def not_null(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def positive(c: str) -> Column:
    """Null or <= 0 is an offender."""
    return F.count_if(F.col(c).isNull() | (F.col(c) <= 0))


def non_negative(c: str) -> Column:
    """< 0 is an offender; null and zero pass."""
    return F.count_if(F.col(c) < 0)


def date_order(earlier: str, later: str) -> Column:
    """The later date before the earlier one; nulls and equal dates pass."""
    return F.count_if(F.col(later) < F.col(earlier))


def row_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Evaluate several row-level checks of one table in one aggregate."""
    names = list(checks)
    agg = df.agg(*[checks[n].cast("long").alias(f"_c{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', _c{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {pairs}) AS (check, invalid_count)")


def orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> Column | DataFrame:
    """Child rows whose non-null key has no parent row, as a one-row count."""
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    missing = per_key.join(parents, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("invalid_count"))


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null child keys that have no parent, as a one-row count."""
    keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return keys.join(parents, key, "left_anti").agg(F.count(F.lit(1)).cast("long").alias("invalid_count"))


def _named(name: str, one_row: DataFrame) -> DataFrame:
    return one_row.select(F.lit(name).alias("check"), "invalid_count")


def finish_report(parts: Sequence[DataFrame]) -> DataFrame:
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select("check", F.col("invalid_count").cast("long"), (F.col("invalid_count") == 0).alias("passed"))


def quality_gate(report: DataFrame) -> list[tuple[str, int]]:
    """Collect the (small) report and raise naming every failing check."""
    rows = report.collect()
    failures = sorted((r["check"], int(r["invalid_count"])) for r in rows if not r["passed"])
    if failures:
        raise QualityGateError(failures)
    return [(r["check"], int(r["invalid_count"])) for r in rows]


# ------------------------------------------------------------------ silver ---

SILVER_NOT_NULL = (
    ("address", "AddressID"),
    ("country_region", "CountryRegionCode"),
    ("customer_account", "CustomerID"),
    ("person", "BusinessEntityID"),
    ("product", "ProductID"),
    ("product_category", "ProductCategoryID"),
    ("product_subcategory", "ProductSubcategoryID"),
    ("sales_order_header", "SalesOrderID"),
)

SILVER_ORPHANS = (
    ("sales_order_detail", "ProductID", "product", "ProductID"),
    ("sales_order_header", "CustomerID", "customer_account", "CustomerID"),
    ("sales_order_header", "TerritoryID", "sales_territory", "TerritoryID"),
    ("product", "ProductSubcategoryID", "product_subcategory", "ProductSubcategoryID"),
    ("product_subcategory", "ProductCategoryID", "product_category", "ProductCategoryID"),
)


def silver_quality_report(silver: Callable[[str], DataFrame]) -> DataFrame:
    """The nineteen silver checks over conformed tables (``silver(name)`` gives each table)."""
    parts = []
    for table, col in SILVER_NOT_NULL:
        if table == "sales_order_header":
            continue
        parts.append(row_checks(silver(table), {f"not_null:{table}.{col}": not_null(col)}))
    header = silver("sales_order_header")
    parts.append(
        row_checks(
            header,
            {
                "not_null:sales_order_header.SalesOrderID": not_null("SalesOrderID"),
                "date_order:sales_order_header.ShipDate": date_order("OrderDate", "ShipDate"),
                "date_order:sales_order_header.DueDate": date_order("OrderDate", "DueDate"),
            },
        )
    )
    detail = silver("sales_order_detail")
    parts.append(
        row_checks(
            detail,
            {
                "not_null:sales_order_detail.SalesOrderDetailID": not_null("SalesOrderDetailID"),
                "positive:sales_order_detail.OrderQty": positive("OrderQty"),
                "non_negative:sales_order_detail.UnitPrice": non_negative("UnitPrice"),
                "non_negative:sales_order_detail.LineTotal": non_negative("LineTotal"),
            },
        )
    )
    for child, key, parent, parent_key in SILVER_ORPHANS:
        parts.append(_named(f"orphan:{child}.{key}", orphan_rows(silver(child), key, silver(parent), parent_key)))
    return finish_report(parts)


# -------------------------------------------------------------------- gold ---

DIMENSION_KEYS = (
    ("dim_customer", "CustomerKey"),
    ("dim_product", "ProductKey"),
    ("dim_territory", "TerritoryKey"),
    ("dim_salesperson", "SalesPersonKey"),
    ("dim_date", "DateKey"),
)

FACT_DIMENSION_KEYS = (
    ("CustomerKey", "dim_customer"),
    ("ProductKey", "dim_product"),
    ("DateKey", "dim_date"),
    ("TerritoryKey", "dim_territory"),
    ("SalesPersonKey", "dim_salesperson"),
)


def key_checks(dim: DataFrame, table: str, key: str) -> DataFrame:
    """null_key (rows with a null key) and duplicate_key (key values on more than one row, null one value)."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("_null"),
        F.count_if(F.col("_n") > 1).cast("long").alias("_dup"),
    )
    return agg.selectExpr(
        f"stack(2, 'null_key:{table}.{key}', _null, 'duplicate_key:{table}.{key}', _dup) AS (check, invalid_count)"
    )


def gold_quality_report(gold: Callable[[str], DataFrame]) -> DataFrame:
    """The twenty-two gold checks over the star (``gold(name)`` gives each table)."""
    parts = [key_checks(gold(t), t, k) for t, k in DIMENSION_KEYS]
    fact = gold("fact_sales")
    parts.append(
        row_checks(
            fact,
            {
                **{f"not_null:fact_sales.{c}": not_null(c) for c in
                   ("SalesOrderID", "SalesOrderDetailID", "DateKey", "CustomerKey", "ProductKey")},
                "positive:fact_sales.OrderQty": positive("OrderQty"),
                "non_negative:fact_sales.LineTotal": non_negative("LineTotal"),
            },
        )
    )
    dim_key = dict(DIMENSION_KEYS)
    for key, dim in FACT_DIMENSION_KEYS:
        parts.append(_named(f"orphan:fact_sales.{key}", orphan_keys(fact, key, gold(dim), dim_key[dim])))
    return finish_report(parts)


# ------------------------------------------------------------------ audits ---


def unmatched_fact_audit(gold: Callable[[str], DataFrame]) -> DataFrame:
    """Fact rows whose key matches no dimension row, per dimension; null keys count."""
    fact = gold("fact_sales")
    dim_key = dict(DIMENSION_KEYS)
    parts = []
    for key, dim in FACT_DIMENSION_KEYS:
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        keys = gold(dim).select(F.col(dim_key[dim]).alias(key)).distinct()
        missing = per_key.join(keys, key, "left_anti")
        parts.append(
            missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("unmatched_rows")).select(
                F.lit(dim).alias("dimension"), "unmatched_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headerless_line_audit(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Orders whose conformed lines have no conformed header (the fact drops them)."""
    per_order = detail.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum("LineTotal").alias("_rev"),
        F.max("ModifiedDate").alias("latest_modified"),
    )
    missing = per_order.join(header.select("SalesOrderID"), "SalesOrderID", "left_anti")
    return missing.select(
        "SalesOrderID", "line_count", to_double("_rev").alias("line_revenue"), "latest_modified"
    )


#: The JSON form of a row cuts timestamps to milliseconds unless told otherwise.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def duplicate_key_report(raw: Callable[[str], DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows and distinct conform keys.

    Two nested aggregations per table, each with map-side combine: rows are
    grouped by their key and a SHA-256 digest of the whole row (exact repeats
    collapse), those groups by the key. Shuffling a 32-byte digest instead of
    the row keeps long text columns out of the shuffle; the JSON form of the
    row keeps null apart from the empty string. The country code key is
    compared after cleaning, as conforming does.
    """
    from starmart.functions.text import upper_code

    parts = []
    for name, spec in ENTITIES.items():
        df = raw(name)
        cols = spec.column_names
        key_cols = [upper_code(c).alias(f"_k{i}") if name == "country_region" else F.col(c).alias(f"_k{i}")
                    for i, c in enumerate(spec.key)]
        whole = F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampNTZFormat": MICROSECONDS, "timestampFormat": MICROSECONDS})
        digest = F.sha2(whole, 256).alias("_row")
        keyed = df.select(*key_cols, digest)
        key_names = [f"_k{i}" for i in range(len(spec.key))]
        by_row = keyed.groupBy(*key_names, "_row").agg(F.count(F.lit(1)).alias("_n"))
        by_key = by_row.groupBy(*key_names).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        parts.append(
            by_key.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw_rows"),
                F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------- quarantine ---


@dataclass
class QuarantineResult:
    quarantine: DataFrame
    header: DataFrame
    detail: DataFrame


def _has_parent(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(parents.withColumn(flag, F.lit(True)), key, "left")


def _failed(checks: dict[str, Column]) -> Column:
    """Array of the names of the checks a row fails."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )


def quarantine_orders(
    header: DataFrame, detail: DataFrame, customer: DataFrame, product: DataFrame, territory: DataFrame
) -> QuarantineResult:
    """Split conformed order rows into passing rows and one quarantine row per failed check."""
    h = _has_parent(header, "CustomerID", customer, "CustomerID", "_cust_ok")
    h = _has_parent(h, "TerritoryID", territory, "TerritoryID", "_terr_ok")
    h = h.withColumn(
        "_failed",
        _failed(
            {
                "date_order:sales_order_header.ShipDate": F.col("ShipDate") < F.col("OrderDate"),
                "date_order:sales_order_header.DueDate": F.col("DueDate") < F.col("OrderDate"),
                "orphan:sales_order_header.CustomerID": F.col("CustomerID").isNotNull() & F.col("_cust_ok").isNull(),
                "orphan:sales_order_header.TerritoryID": F.col("TerritoryID").isNotNull() & F.col("_terr_ok").isNull(),
            }
        ),
    )
    d = _has_parent(detail, "ProductID", product, "ProductID", "_prod_ok")
    d = d.withColumn(
        "_failed",
        _failed(
            {
                "positive:sales_order_detail.OrderQty": F.col("OrderQty").isNull() | (F.col("OrderQty") <= 0),
                "non_negative:sales_order_detail.UnitPrice": F.col("UnitPrice") < 0,
                "non_negative:sales_order_detail.LineTotal": F.col("LineTotal") < 0,
                "orphan:sales_order_detail.ProductID": F.col("ProductID").isNotNull() & F.col("_prod_ok").isNull(),
            }
        ),
    )
    # Both tables are checked once; the passing and the failing rows read the result.
    ensure_checkpoint_dir(header.sparkSession)
    h, d = h.checkpoint(), d.checkpoint()
    q_header = h.select(
        F.lit("sales_order_header").alias("table_name"),
        "SalesOrderID",
        F.lit(None).cast("bigint").alias("SalesOrderDetailID"),
        F.explode("_failed").alias("check"),
    )
    q_detail = d.select(
        F.lit("sales_order_detail").alias("table_name"),
        "SalesOrderID",
        "SalesOrderDetailID",
        F.explode("_failed").alias("check"),
    )
    ok_header = h.where(F.size("_failed") == 0).select(*header.columns)
    ok_detail = d.where(F.size("_failed") == 0).select(*detail.columns)
    return QuarantineResult(q_header.unionByName(q_detail), ok_header, ok_detail)

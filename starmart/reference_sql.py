"""Reference SQL for DuckDB that states what each query returns.

The SQL is an independent, single-machine formulation of the same results,
used by the tests to check the Spark plans on small tables. It expects the raw
extracts registered as views under their entity names. ``query_sql(name)``
returns one statement: the conformed-entity and star expressions
(``operators/conformed_tables.sql``, ``operators/star_tables.sql``) followed by
the query's own body (``plans/sql/<name>.sql``).
"""

from __future__ import annotations

from pathlib import Path

from starmart.specs import ENTITIES, OTHER_ENTITIES

_HERE = Path(__file__).parent
_CONFORMED = _HERE / "operators" / "conformed_tables.sql"
_STAR = _HERE / "operators" / "star_tables.sql"
_QUERIES = _HERE / "plans" / "sql"

STAR_TABLES = ("dim_customer", "dim_product", "dim_territory", "dim_salesperson", "dim_date", "fact_sales")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


ANALYTIC_VIEWS = (
    "monthly_sales_growth",
    "category_revenue_share",
    "customer_lifetime_value",
    "top_customers_lifetime_value",
    "inactive_customers",
    "top_products_by_month",
    "product_pairs",
    "territory_yoy_growth",
    "salespeople_above_average",
    "customer_churn_risk",
    "purchase_interval_by_segment",
    "low_margin_products",
    "monthly_sales_anomalies",
    "sales_by_weekday_season",
    "customer_segment_progression",
    "rfm_segmentation",
)


def _views_body() -> str:
    """Row counts of the sixteen analytical views, each view's statement as a subquery."""
    parts = [
        f"SELECT '{v}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({_body(v)}) AS {v}_rows"
        for v in ANALYTIC_VIEWS
    ]
    return "\nUNION ALL ".join(parts)


def _extract_quality_body() -> str:
    """Missing values per table, column and month, compared with all earlier months."""
    values = "\nUNION ALL ".join(
        f"""SELECT '{t}' AS table_name, column_name, extract_month, v FROM (
            SELECT strftime(ModifiedDate, '%Y-%m') AS extract_month, CAST(COLUMNS(*) AS VARCHAR) FROM {t}
        ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE extract_month)))"""
        for t in [*ENTITIES, *OTHER_ENTITIES]
    )
    return f"WITH cells AS ({values})" + _strip_comments((_QUERIES / "extract_quality_history.sql").read_text())


def _body(name: str) -> str:
    if name == "publish_analytics_views":
        return _views_body()
    if name == "extract_quality_history":
        return _extract_quality_body()
    if name.startswith("conform_") and name[len("conform_"):] in ENTITIES:
        return f"SELECT * FROM c_{name[len('conform_'):]}"
    if name.startswith("build_") and name[len("build_"):] in STAR_TABLES:
        return f"SELECT * FROM {name[len('build_'):]}"
    path = _QUERIES / f"{name}.sql"
    if not path.exists():
        raise KeyError(f"no reference SQL for {name}")
    return _strip_comments(path.read_text())


def available() -> list[str]:
    names = [f"conform_{e}" for e in ENTITIES] + [f"build_{t}" for t in STAR_TABLES]
    return names + sorted(p.stem for p in _QUERIES.glob("*.sql")) + ["publish_analytics_views"]


def query_sql(name: str) -> str:
    """One DuckDB statement computing the named query from the raw extract views."""
    prefix = _strip_comments(_CONFORMED.read_text()) + ",\n" + _strip_comments(_STAR.read_text())
    body = _body(name)
    if body[:4].upper() == "WITH":
        return f"WITH {prefix},\n{body[4:].lstrip()}"
    return f"WITH {prefix}\n{body}"

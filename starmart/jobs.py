"""Runnable jobs: each takes a SparkSession and the folder of raw extracts.

Every job reads the raw Parquet extracts under ``root``, conforms them, builds
what it needs of the star and returns the result as a lazy DataFrame (jobs that
publish tables write them first and return a report). They are the entry points
a scheduler or a notebook calls; the operators they compose live in
``starmart.operators`` and ``starmart.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import extracts, history, quality
from starmart.operators.conform import conform
from starmart.operators.star import READ_COLUMNS, build_fact_sales as fact_of
from starmart.plans import (
    cube,
    customers,
    products,
    recommendations,
    refresh,
    sales,
    segments,
    shipping,
    territories,
)
from starmart.sources.catalog import Layers, ensure_database, overwrite_table
from starmart.sources.tables import RawTables, read_raw
from starmart.specs import ENTITIES, OTHER_ENTITIES


def _star(spark: SparkSession, root: str):
    return RawTables.of(spark, root).star


# ---------------------------------------------------------------- conform ----


def _conformed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return RawTables.of(spark, root).conformed(name)


def conform_address(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "address")


def conform_country_region(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "country_region")


def conform_customer_account(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "customer_account")


def conform_person(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "person")


def conform_product(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "product")


def conform_product_category(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "product_category")


def conform_product_subcategory(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "product_subcategory")


def conform_sales_order_detail(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "sales_order_detail")


def conform_sales_order_header(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "sales_order_header")


def conform_sales_person(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "sales_person")


def conform_sales_territory(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "sales_territory")


def conform_state_province(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "state_province")


# ------------------------------------------------------------------ star -----


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_customer


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_product


def build_dim_territory(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_territory


def build_dim_salesperson(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_salesperson


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_date


def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_sales


# ------------------------------------------------------------- analytics -----


def monthly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.monthly_sales_growth(s.fact_sales, s.dim_date)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.category_revenue_share(s.fact_sales, s.dim_product, s.dim_date)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.customer_lifetime_value(s.fact_sales, s.dim_customer)


def top_customers_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.top_customers_lifetime_value(s.fact_sales, s.dim_customer)


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.inactive_customers(s.fact_sales, s.dim_customer, s.dim_date)


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return products.top_products_by_month(s.fact_sales, s.dim_product, s.dim_date)


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return products.product_pairs(s.fact_sales, s.dim_product)


def product_pairs_by_order(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return products.product_pairs_by_order(s.fact_sales, s.dim_product)


def territory_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return territories.territory_yoy_growth(s.fact_sales, s.dim_territory, s.dim_date)


def salespeople_above_average(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return territories.salespeople_above_average(s.fact_sales, s.dim_salesperson, s.dim_territory)


def sales_quota_attainment(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return territories.sales_quota_attainment(s.fact_sales, s.dim_salesperson, s.dim_date)


def customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.customer_churn_risk(s.fact_sales, s.dim_customer, s.dim_date)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.customer_cohort_retention(s.fact_sales, s.dim_date)


def purchase_interval_by_segment(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.purchase_interval_by_segment(s.fact_sales, s.dim_date)


def low_margin_products(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return products.low_margin_products(s.fact_sales, s.dim_product)


def monthly_sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.monthly_sales_anomalies(s.fact_sales, s.dim_date)


def sales_by_weekday_season(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.sales_by_weekday_season(s.fact_sales, s.dim_date)


def customer_segment_progression(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.customer_segment_progression(s.fact_sales, s.dim_customer, s.dim_date)


def rfm_segmentation(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.rfm_segmentation(s.fact_sales, s.dim_customer, s.dim_date)


def rfm_segmentation_approx(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.rfm_segmentation_approx(s.fact_sales, s.dim_customer, s.dim_date)


def rfm_cluster_segments(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return segments.rfm_cluster_segments(s.fact_sales, s.dim_customer, s.dim_date)


def conform_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employees cleaned, one row each; not among the extracts that the warehouse loads."""
    return conform("employee", read_raw(spark, root, "employee"))


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sales.approx_monthly_active_customers(s.fact_sales, s.dim_date)


def category_profit_at_order_cost(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    versions = RawTables.of(spark, root).raw("product")
    fact = _fact_with(spark, root, order_columns=("OrderDate",))
    return products.category_profit_at_order_cost(fact, versions, s.dim_product, s.dim_date)


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    fact = _fact_with(spark, root, line_columns=("SpecialOfferID",))
    return products.discount_impact(fact, s.dim_product, s.dim_date)


def sales_by_ship_location(spark: SparkSession, root: str) -> DataFrame:
    rt = RawTables.of(spark, root)
    places = shipping.ship_locations(
        rt.conformed("address", ("AddressID", "City", "StateProvinceID")),
        rt.conformed("state_province"),
        rt.conformed("country_region"),
    )
    return shipping.sales_by_ship_location(_fact_with(spark, root, order_columns=("ShipToAddressID",)), places)


def order_fulfilment_delays(spark: SparkSession, root: str) -> DataFrame:
    shipments = conform("order_shipment", read_raw(spark, root, "order_shipment"))
    orders = RawTables.of(spark, root).conformed(
        "sales_order_header", ("SalesOrderID", "OrderDate", "DueDate", "TerritoryID")
    )
    return shipping.order_fulfilment_delays(shipments, orders, _star(spark, root).dim_territory)


def product_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    s = _star(spark, root)
    return recommendations.product_recommendations(s.fact_sales, s.dim_customer, s.dim_product, n)


def dashboard_sales_cube(spark: SparkSession, root: str, layers: Layers = Layers()) -> DataFrame:
    """Publish the dashboard's dataset as ``<marts>.sales_cube``."""
    s = _star(spark, root)
    ensure_database(spark, layers.marts, layers.comments["marts"])
    table = f"{layers.marts}.sales_cube"
    overwrite_table(cube.sales_cube(s.fact_sales, s.dim_product, s.dim_territory, s.dim_date), table, layers.table_format)
    return spark.table(table)


def _fact_with(
    spark: SparkSession, root: str, line_columns: tuple[str, ...] = (), order_columns: tuple[str, ...] = ()
) -> DataFrame:
    """The sales fact with further columns of its order lines or orders."""
    rt = RawTables.of(spark, root)
    lines = rt.conformed("sales_order_detail", READ_COLUMNS["sales_order_detail"] + line_columns)
    order_read = tuple(dict.fromkeys(READ_COLUMNS["sales_order_header"] + order_columns))
    orders = rt.conformed("sales_order_header", order_read)
    return fact_of(lines, orders, line_columns, order_columns)


# ---------------------------------------------------------------- quality ----


def silver_quality_report(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """The silver checks; raises with every failing check unless ``strict`` is off."""
    return _gated(quality.silver_quality_report(RawTables.of(spark, root).conformed), strict)


def gold_quality_report(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """The gold checks; raises with every failing check unless ``strict`` is off."""
    s = _star(spark, root)
    return _gated(quality.gold_quality_report(s.tables().__getitem__), strict)


def _gated(report: DataFrame, strict: bool) -> DataFrame:
    if strict:
        quality.quality_gate(report)
    return report


def unmatched_fact_audit(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.unmatched_fact_audit(s.tables().__getitem__)


def headerless_line_audit(spark: SparkSession, root: str) -> DataFrame:
    rt = RawTables.of(spark, root)
    return quality.headerless_line_audit(rt.conformed("sales_order_detail"), rt.conformed("sales_order_header"))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(RawTables.of(spark, root).raw)


def extract_quality_history(
    spark: SparkSession, root: str, max_rise: float = 0.1, layers: Layers = Layers()
) -> DataFrame:
    """Measure every monthly extract under ``root`` and keep the result in ``<history>.extract_quality``.

    The history holds the measurements of each folder once, under its path: measuring a
    folder again replaces its rows and keeps those of all others.
    """
    tables = {name: read_raw(spark, root, name) for name in sorted({**ENTITIES, **OTHER_ENTITIES})}
    measured = extracts.extract_quality(tables, max_rise).withColumn("extract_root", F.lit(root))
    ensure_database(spark, layers.history, layers.comments["history"])
    table = f"{layers.history}.extract_quality"
    if spark.catalog.tableExists(table):
        measured = measured.unionByName(spark.table(table).where(F.col("extract_root") != root))
    overwrite_table(measured, table, layers.table_format)
    return spark.table(table).where(F.col("extract_root") == root).drop("extract_root")


def quarantine_invalid_rows(spark: SparkSession, root: str, layers: Layers = Layers()) -> DataFrame:
    """Divert failing order rows to ``<quarantine>.sales_order_rows``; passing rows go to silver."""
    rt = RawTables.of(spark, root)
    result = quality.quarantine_orders(
        rt.conformed("sales_order_header"),
        rt.conformed("sales_order_detail"),
        rt.conformed("customer_account"),
        rt.conformed("product"),
        rt.conformed("sales_territory"),
    )
    ensure_database(spark, layers.quarantine, layers.comments["quarantine"])
    ensure_database(spark, layers.silver, layers.comments["silver"])
    overwrite_table(result.quarantine, f"{layers.quarantine}.sales_order_rows", layers.table_format)
    overwrite_table(result.header, f"{layers.silver}.sales_order_header", layers.table_format)
    overwrite_table(result.detail, f"{layers.silver}.sales_order_detail", layers.table_format)
    return spark.table(f"{layers.quarantine}.sales_order_rows")


# ---------------------------------------------------------------- refresh ----


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Conform the raw extracts under ``root`` into the silver layer, gated by the silver checks."""
    return refresh.silver_refresh(spark, RawTables.of(spark, root).raw)


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the star from the conformed extracts under ``root``, gated by the gold checks."""
    return refresh.gold_refresh(spark, RawTables.of(spark, root).conformed)


def publish_analytics_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star from ``root``, then create or replace the sixteen views over it."""
    refresh.gold_refresh(spark, RawTables.of(spark, root).conformed).collect()
    return refresh.publish_analytics_views(spark)


# ---------------------------------------------------------------- history ----


def customer_history_scd2(spark: SparkSession, root: str, layers: Layers = Layers()) -> DataFrame:
    """Write the dated version history of customer accounts to ``<history>.customer_account``."""
    ensure_database(spark, layers.history, layers.comments["history"])
    table = f"{layers.history}.customer_account"
    overwrite_table(history.customer_history(RawTables.of(spark, root).raw("customer_account")), table, layers.table_format)
    return spark.table(table)

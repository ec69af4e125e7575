"""Layer refreshes: silver, gold, analytical views, and the whole warehouse run.

Each refresh follows the same shape: write a new version of every table to its own
folder, run the quality checks on those files, raise naming every failing check,
and only then let the catalog show the new versions. A failed write or a failed
gate leaves the previously published tables as they were, and what the refresh wrote is removed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality
from starmart.operators.conform import conform
from starmart.operators.star import build_star
from starmart.plans import analytics_views
from starmart.sources import bronze as bronze_source
from starmart.sources import files
from starmart.sources.catalog import (
    Buckets,
    Layers,
    ensure_database,
    quoted,
    read_layer_table,
    read_version,
    switch_to,
    table_counts,
    unpublished,
    with_audit_time,
    write_version,
)
from starmart.specs import ENTITIES

STAR_TABLES = ("dim_customer", "dim_product", "dim_territory", "dim_salesperson", "dim_date", "fact_sales")

#: Tables as large as the order lines, joined on SalesOrderID. They are published in buckets of it.
ORDER_TABLES = ("sales_order_header", "sales_order_detail", "fact_sales")


def order_buckets(spark: SparkSession, layers: Layers) -> Buckets:
    return Buckets("SalesOrderID", layers.order_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


class EmptyLayerTableError(RuntimeError):
    """A table about to be published has no rows."""


def _publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    report_of: Callable[[Callable[[str], DataFrame]], DataFrame],
    database: str,
    comment: str,
    audit_column: str,
    run_ts: dt.datetime | None,
    layers: Layers,
) -> DataFrame:
    run_ts = run_ts or dt.datetime.now()
    with unpublished(spark) as versions:
        for name, df in tables.items():
            timed = with_audit_time(df, audit_column, run_ts)
            buckets = order_buckets(spark, layers) if name in ORDER_TABLES else None
            versions[name] = write_version(timed, f"{database}.{name}", layers.table_format, buckets)
        quality.quality_gate(report_of({name: read_version(spark, v) for name, v in versions.items()}.__getitem__))
        empty = [name for name, version in versions.items() if not version.rows]
        if empty:
            raise EmptyLayerTableError(f"refusing to publish empty table(s): {', '.join(empty)}")
    ensure_database(spark, database, comment)
    for version in versions.values():
        switch_to(spark, version)
    return table_counts(spark, [(name, f"{database}.{name}") for name in tables])


def silver_refresh(
    spark: SparkSession,
    source: Callable[[str], DataFrame],
    layers: Layers = Layers(),
    run_ts: dt.datetime | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Conform the twelve entities from ``source(name)``, gate with the silver checks, publish.

    Returns (table_name, row_count) of the published silver tables.
    """
    tables = {name: conform(name, source(name), lenient) for name in ENTITIES}
    return _publish(
        spark,
        tables,
        quality.silver_quality_report,
        layers.silver,
        layers.comments["silver"],
        "_silver_processed_at",
        run_ts,
        layers,
    )


def gold_refresh(
    spark: SparkSession,
    silver: Callable[[str], DataFrame],
    layers: Layers = Layers(),
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Build the star from conformed tables, gate with the gold checks, publish six tables."""
    star = build_star(silver)
    return _publish(
        spark,
        star.tables(),
        quality.gold_quality_report,
        layers.gold,
        layers.comments["gold"],
        "_gold_processed_at",
        run_ts,
        layers,
    )


def published(spark: SparkSession, database: str) -> Callable[[str], DataFrame]:
    """Lookup of a layer's published tables, audit columns dropped."""
    return lambda name: read_layer_table(spark, f"{database}.{name}")


def publish_analytics_views(spark: SparkSession, layers: Layers = Layers()) -> DataFrame:
    """Create or replace the sixteen views in the gold layer; return (view_name, row_count).

    The catalog keeps each view's text and no rows. Every session that uses the catalog can
    query them, and they show whatever the gold tables hold at that time. They last as long as the
    catalog does: with a persistent metastore, beyond the application.
    """
    for name in analytics_views.VIEWS:
        spark.sql(analytics_views.statement(name, quoted(layers.gold)))
    return table_counts(spark, [(name, f"{layers.gold}.{name}") for name in analytics_views.VIEWS], name_col="view_name")


def layer_summary(spark: SparkSession, layer_names=("bronze", "silver", "gold"), layers: Layers = Layers()) -> DataFrame:
    """(layer, table_name, row_count) of every table published in the given layers; views are not listed."""
    parts = []
    for layer in layer_names:
        database = getattr(layers, layer)
        if not spark.catalog.databaseExists(database):
            continue
        names = sorted(
            t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary and t.tableType != "VIEW"
        )
        if names:
            counts = table_counts(spark, [(n, f"{database}.{n}") for n in names])
            parts.append(counts.selectExpr(f"'{layer}' AS layer", "table_name", "row_count"))
    if not parts:
        return spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGES = ("files", "bronze", "silver", "gold", "views")


class StageFailedError(RuntimeError):
    def __init__(self, stage: str, statuses: list[tuple[str, str, int]], cause: BaseException):
        self.stage = stage
        self.statuses = statuses
        super().__init__(f"warehouse refresh stopped at stage '{stage}': {cause}")


def warehouse_refresh(
    spark: SparkSession,
    raw_root: str,
    layers: Layers = Layers(),
    manifest: list[str] | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run file checks, bronze, silver, gold and views in order; stop at the first failure.

    Returns (stage, status, objects_published). A failing stage marks the later
    stages 'skipped' and raises :class:`StageFailedError` naming it. Every stage
    overwrites what it publishes, so a rerun after a stop starts over and, on
    unchanged inputs, publishes the same rows.
    """
    run_ts = run_ts or dt.datetime.now()
    manifest = manifest or files.default_manifest(ENTITIES)

    def run_files() -> int:
        files.manifest_check(spark, raw_root, manifest, strict=True)
        return 0  # the check publishes no table

    # A stage publishes all of its tables or views or raises, so their number is known. The reports
    # that the stages return would read every table, and run every view, to tell it.
    def run_bronze() -> int:
        bronze_source.bronze_load(spark, raw_root, layers, run_ts)
        return len(ENTITIES)

    def run_silver() -> int:
        silver_refresh(spark, bronze_source.typed_bronze(spark, layers), layers, run_ts)
        return len(ENTITIES)

    def run_gold() -> int:
        gold_refresh(spark, published(spark, layers.silver), layers, run_ts)
        return len(STAR_TABLES)

    def run_views() -> int:
        publish_analytics_views(spark, layers)
        return len(analytics_views.VIEWS)

    steps = dict(zip(STAGES, (run_files, run_bronze, run_silver, run_gold, run_views)))
    statuses: list[tuple[str, str, int]] = []
    for i, stage in enumerate(STAGES):
        try:
            published_count = steps[stage]()
        except Exception as exc:
            statuses.append((stage, "failed", 0))
            statuses.extend((later, "skipped", 0) for later in STAGES[i + 1:])
            raise StageFailedError(stage, statuses, exc) from exc
        statuses.append((stage, "succeeded", int(published_count)))
    return spark.createDataFrame(statuses, "stage string, status string, objects_published bigint")

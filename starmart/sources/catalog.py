"""Catalog tables of the three layers: create namespaces, publish and read tables.

Publishing a table writes its rows to a new version folder below the table's
place in the database location (``<db location>/<table>/v<run id>``) and then
points the catalog table at that folder. A layer writes all its versions before
it switches the first table (``write_version``, ``switch_to``). Readers keep seeing
the previous version until the switch, a failed write leaves the published tables
untouched and no folder behind, and no published version is deleted (retention is left to the operator, as with
a table format's vacuum). This also works when the catalog forgets its tables
between applications while the warehouse folders remain. The format is a
parameter (Parquet by default). Row counts are taken with
``DataFrame.observe`` during the write, so the table is not scanned again just
to count it.

Large tables that are joined on the same key can be published in buckets of that
key (``Buckets``). Joins and groupings on it then read matching buckets side by side
and move no rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("_source_file", "_ingested_at", "_silver_processed_at", "_gold_processed_at")


@dataclass(frozen=True)
class Layers:
    """Namespace names of the bronze, silver and gold layers, the table format and the order tables' buckets.

    ``order_buckets`` should give buckets of a few hundred MB; None takes the session's shuffle partitions.
    """

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    quarantine: str = "quarantine"
    history: str = "history"
    marts: str = "marts"
    table_format: str = "parquet"
    order_buckets: int | None = None
    comments: dict = field(
        default_factory=lambda: {
            "bronze": "Raw extracts as text, one table per entity, with source file and load time",
            "silver": "Conformed entities: cleaned, typed, one row per key",
            "gold": "Star schema: five dimensions and the sales fact",
            "quarantine": "Order rows diverted by row-level checks, with the failed check",
            "history": "Dated versions of slowly changing entities and past quality measurements",
            "marts": "Datasets prepared for dashboards",
        }
    )


@dataclass(frozen=True)
class Buckets:
    """How a table's rows are dealt into files: by the hash of ``column``, sorted by it."""

    column: str
    count: int


@dataclass(frozen=True)
class Version:
    """Rows written for a table that the catalog does not show yet."""

    table: str
    path: str
    table_format: str
    rows: int
    buckets: Buckets | None = None


def quoted(name: str) -> str:
    """A dotted name (``schema.table``, ``catalog.schema.table``) with each part quoted."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, comment: str | None = None) -> None:
    """Create the namespace ``schema`` or ``catalog.schema`` if it does not exist yet."""
    text = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{text}")


def with_audit_time(df: DataFrame, column: str, run_ts: dt.datetime | None) -> DataFrame:
    """Add the layer's processing time: the given run time, or the query's current time."""
    value = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    return df.withColumn(column, value)


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds the versions of ``database.table`` or ``catalog.database.table``.

    It is known before the database exists: Spark creates databases below its warehouse folder.
    """
    database, name = table.rsplit(".", 1)
    if spark.catalog.databaseExists(database):
        location = spark.catalog.getDatabase(database).locationUri
    else:
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database.rsplit('.', 1)[-1]}.db"
    return f"{location.rstrip('/')}/{name}"


def overwrite_table(df: DataFrame, table: str, table_format: str = "parquet") -> int:
    """Publish ``df`` as the new content and schema of ``table``; return the number of rows written."""
    version = write_version(df, table, table_format)
    switch_to(df.sparkSession, version)
    return version.rows


def write_version(df: DataFrame, table: str, table_format: str = "parquet", buckets: Buckets | None = None) -> Version:
    """Write ``df`` to a new folder of ``table`` without changing what readers see."""
    spark = df.sparkSession
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S")
    path = f"{table_folder(spark, table)}/v{stamp}-{uuid.uuid4().hex[:8]}"
    obs = Observation(f"rows:{table}:{uuid.uuid4().hex[:8]}")
    dealt = df.repartition(buckets.count, buckets.column) if buckets else df
    writer = dealt.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(table_format).mode("errorifexists")
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
        raise RuntimeError(f"{table} is a managed table not published by this library; not replacing it")
    try:
        if buckets:
            _save_in_buckets(spark, writer, path, buckets)
        else:
            writer.save(path)
    except Exception:
        discard(spark, path)
        raise
    return Version(table, path, table_format, int(obs.get["rows"]), buckets)


def _save_in_buckets(spark: SparkSession, writer: DataFrameWriter, path: str, buckets: Buckets) -> None:
    """Spark writes buckets only for a table, so a passing one outside the layers names the folder meanwhile."""
    passing = f"spark_catalog.default.written_{uuid.uuid4().hex}"
    try:
        writer.bucketBy(buckets.count, buckets.column).sortBy(buckets.column).option("path", path).saveAsTable(passing)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {passing}")


@contextmanager
def unpublished(spark: SparkSession) -> Iterator[dict[str, Version]]:
    """Versions by name, to be filled; if the block fails, their folders are removed."""
    versions: dict[str, Version] = {}
    try:
        yield versions
    except Exception:
        for version in versions.values():
            discard(spark, version.path)
        raise


def discard(spark: SparkSession, path: str) -> None:
    """Remove the folder of a version that this run wrote and does not publish."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """The rows of a written version, without audit columns."""
    df = spark.read.format(version.table_format).load(version.path)
    return df.drop(*AUDIT_COLUMNS)


def switch_to(spark: SparkSession, version: Version) -> None:
    """Let the catalog table show ``version``.

    A table that keeps its columns and buckets is pointed at the new folder in one step. Only one
    whose columns or buckets changed is dropped and created again.
    """
    name = quoted(version.table)
    new = spark.read.format(version.table_format).load(version.path)
    if spark.catalog.tableExists(version.table):
        if spark.table(version.table).dtypes == new.dtypes and table_buckets(spark, version.table) == version.buckets:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version.path}'")
            spark.catalog.refreshTable(version.table)
            return
        spark.sql(f"DROP TABLE {name}")
    if version.buckets is None:
        spark.catalog.createTable(version.table, path=version.path, source=version.table_format)
        return
    columns = ", ".join(f"`{column}` {kind}" for column, kind in new.dtypes)
    key = f"`{version.buckets.column}`"
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING {version.table_format} "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {version.buckets.count} BUCKETS LOCATION '{version.path}'"
    )


def table_buckets(spark: SparkSession, table: str) -> Buckets | None:
    """The buckets of a published table, if it has any."""
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").collect()}
    if "Num Buckets" not in about:
        return None
    return Buckets(about["Bucket Columns"].strip("[]`"), int(about["Num Buckets"]))


def read_layer_table(spark: SparkSession, table: str) -> DataFrame:
    """A published table without the audit columns of its layer."""
    df = spark.table(table)
    return df.drop(*[c for c in AUDIT_COLUMNS if c in df.columns])


def table_counts(spark: SparkSession, tables: list[tuple[str, str]], name_col: str = "table_name") -> DataFrame:
    """(name, row_count) for each (name, qualified table), counted by Spark when the result is read."""
    parts = [
        spark.table(qualified).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, qualified in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

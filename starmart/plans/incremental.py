"""Incremental loading of order batches into silver and the fact.

Without a transactional table format, each table is kept as versions under a
shared state folder, with a commit log written only after a version's files are
complete (merge on read). An upsert writes just the conformed batch as a delta -
its cost follows the batch, not the table. Readers merge the versions under the
latest-row rule, which is a total order over rows, so the result never depends on
the order in which batches arrived and applying a batch twice changes nothing.
Every few deltas are merged into one version of level 1, every few of those into
one of level 2, and so on. This keeps reads short, and a row is written again once
per level, not at every merge. A job that stops half-way leaves the last
committed state intact.

The fact is refreshed per batch for the touched orders only: their current
headers and lines are read from silver through a semi-join on the touched
SalesOrderIDs, the fact rows of those orders are rebuilt, and the rebuilt rows
become a fact delta that replaces every earlier row of the same orders. When many
batches are applied, silver is searched once for the orders of several of them.

With a table format that has MERGE (for example Delta Lake) the same batches
map to one ``MERGE INTO`` per table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starmart.operators.conform import clean_entity
from starmart.operators.dedup import latest_rows
from starmart.operators.star import FACT_SCHEMA, READ_COLUMNS, build_fact_sales
from starmart.sources.catalog import discard
from starmart.sources.storage import state_path
from starmart.specs import ENTITIES

ORDER_TABLES = ("sales_order_header", "sales_order_detail")
BLOCK = "_order_block"
MONTH = "_modified_month"
VERSION = "_version"
BATCH = "_batch"
_FACT_TYPES = [tuple(part.split()) for part in FACT_SCHEMA.split(", ")]
#: Kinds of versions besides merged ones, which are named by their level. A full one replaces all before it.
FULL, DELTA = "full", "delta"
LEVELS = {DELTA: 0, FULL: math.inf}


@dataclass(frozen=True)
class Batch:
    """One extract batch: its sequence id and the raw rows per order table."""

    batch_id: int
    header: DataFrame
    detail: DataFrame


@dataclass(frozen=True)
class Touched:
    """The orders that each of a few batches touches, and what silver held of them before version ``since``."""

    keys: DataFrame
    blocks: dict[int, list[int]]
    stored: dict[str, DataFrame]
    since: int


class VersionLog:
    """Versions of named tables in one folder: deltas and merged versions, with a commit log.

    The commit log is a folder of empty marker files named
    ``<seq>-<batch id>-<delta|level|full>-<attempt>``, created after the version's
    files are fully written. Every attempt writes into its own folder
    (``v=<seq>-<attempt>``): a retry after a crash never touches the files of
    the failed attempt, which readers ignore because no marker names it, and
    re-applying a batch never overwrites a folder it reads.
    """

    def __init__(self, spark: SparkSession, location: str, table_format: str = "parquet"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.table_format = table_format
        self._log: list[tuple[int, int, str, str]] | None = None
        self._attempt = uuid.uuid4().hex[:12]

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _entries(self) -> list[tuple[int, int, str, str]]:
        if self._log is None:
            fs, log = self._fs_path(f"{self.location}/_commits")
            entries = []
            if fs.exists(log):
                for status in fs.listStatus(log):
                    seq, batch_id, kind, attempt = status.getPath().getName().split("-")
                    entries.append((int(seq), int(batch_id), kind, attempt))
            self._log = sorted(entries)
        return list(self._log)

    def committed(self) -> list[int]:
        """Ids of committed batches, in commit order (a merge repeats its batch id)."""
        return [b for _, b, _, _ in self._entries()]

    def last_committed(self) -> int | None:
        ids = self.committed()
        return ids[-1] if ids else None

    def _current(self) -> list[tuple[float, str]]:
        """Level and folder name of the versions that hold the rows, oldest first.

        A merged version replaces those of lower levels before it, so levels never rise.
        """
        current: list[tuple[float, str]] = []
        for seq, _, kind, attempt in self._entries():
            level = float(kind) if kind.isdigit() else LEVELS[kind]
            while current and (kind == FULL or current[-1][0] < level):
                current.pop()
            current.append((level, f"v={seq}-{attempt}"))
        return current

    def due(self, every: int) -> int:
        """The level of the merged version to write now, or 0: ``every`` versions (2 at least) make one of the next level."""
        levels, level = [found for found, _ in self._current()], 0
        while levels.count(level) + (level > 0) >= max(every, 2):
            level += 1
        return level

    def next_seq(self) -> int:
        entries = self._entries()
        return entries[-1][0] + 1 if entries else 0

    def path(self, table: str, seq: int, attempt: str) -> str:
        return f"{self.location}/{table}/v={seq}-{attempt}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write ``table``'s part of the next version; it counts once the version is committed."""
        target = self.path(table, self.next_seq(), self._attempt)
        writer = df.write.format(self.table_format).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)

    def commit(self, batch_id: int, kind: str) -> None:
        seq = self.next_seq()
        fs, marker = self._fs_path(f"{self.location}/_commits/{seq:08d}-{batch_id}-{kind}-{self._attempt}")
        fs.create(marker, False).close()
        self._log = self._entries() + [(seq, batch_id, kind, self._attempt)]
        self._attempt = uuid.uuid4().hex[:12]

    def _deltas(self, since: int) -> list[str]:
        """Folder names of the deltas from version ``since`` on; their files stay when they are merged."""
        return [f"v={seq}-{attempt}" for seq, _, kind, attempt in self._entries() if kind == DELTA and seq >= since]

    def scan(self, table: str, schema: StructType, below: int | None = None, since: int | None = None) -> DataFrame:
        """The rows of all current versions, with their version's number.

        ``below`` limits them to those that a merge to that level replaces, ``since`` to the
        deltas from that version on. One scan covers them all, so plans stay as short as for a single version.
        """
        current = [name for level, name in self._current() if below is None or level < below]
        paths = [f"{self.location}/{table}/{name}" for name in (current if since is None else self._deltas(since))]
        stored = StructType([*schema.fields, StructField("v", StringType(), True)])
        if not paths:
            rows = self.spark.createDataFrame([], stored)
        else:
            reader = self.spark.read.format(self.table_format).schema(stored)
            rows = reader.option("basePath", f"{self.location}/{table}").load(paths)
        return rows.withColumn(VERSION, F.substring_index("v", "-", 1).cast("int")).drop("v")


class OrderStore:
    """Silver order headers and lines maintained by batch upserts, plus the fact.

    Silver versions are partitioned by order block (``SalesOrderID`` divided
    by ``order_block``), so reading the current rows of the orders a batch
    touched opens only the blocks those orders live in. ``compact_every``
    versions of a level are merged into one of the next, in silver and in the fact.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table_format: str = "parquet",
        compact_every: int = 8,
        order_block: int = 100_000,
    ):
        self.spark = spark
        self.silver = VersionLog(spark, f"{location.rstrip('/')}/silver", table_format)
        self.fact = VersionLog(spark, f"{location.rstrip('/')}/fact", table_format)
        self.compact_every = compact_every
        self.order_block = order_block

    def _block(self) -> Column:
        return F.floor(F.col("SalesOrderID") / self.order_block).cast("bigint")

    def conformed(self, table: str, rows: DataFrame) -> DataFrame:
        """Raw rows cleaned and reduced to one per key, dealt by order block as the silver versions are."""
        return self._latest_by_block(table, clean_entity(ENTITIES[table], rows).withColumn(BLOCK, self._block()))

    def _latest_by_block(self, table: str, rows: DataFrame) -> DataFrame:
        """One row per key, to be written. A block is bounded, so one task takes it and writes one file for it."""
        spec = ENTITIES[table]
        return latest_rows(rows, (BLOCK, *spec.key), spec.column_names, cluster_by=[BLOCK])

    def write_silver(self, table: str, df: DataFrame) -> None:
        """Write rows that carry their order block as ``table``'s part of the next version."""
        self.silver.write(table, df, partition_by=[BLOCK])

    def _versions(self, table: str, below: int | None = None, since: int | None = None) -> DataFrame:
        schema = StructType([*ENTITIES[table].schema().fields, StructField(BLOCK, LongType(), True)])
        return self.silver.scan(table, schema, below, since).drop(VERSION)

    def _blocks(self, keys: DataFrame) -> list[int]:
        """The blocks of a batch's orders: a short list that prunes every version to those partitions."""
        return [r[0] for r in keys.select(self._block().alias("b")).distinct().collect() if r[0] is not None]

    def merged(self, table: str, keys: DataFrame | None = None, blocks: list[int] | None = None) -> DataFrame:
        """The current rows of a silver table, or only those of the orders in ``keys`` (SalesOrderID)."""
        spec, rows = ENTITIES[table], self._versions(table)
        if keys is not None:
            blocks = self._blocks(keys) if blocks is None else blocks
            rows = rows.where(F.col(BLOCK).isin(blocks)).join(keys, "SalesOrderID", "left_semi")
        # Dealt by order, headers and lines meet in the fact without moving again.
        return latest_rows(rows.drop(BLOCK), spec.key, spec.column_names, cluster_by=["SalesOrderID"])

    def current(self, table: str) -> DataFrame:
        """The silver table as of the last committed batch."""
        return self.merged(table)

    def _stored_fact(self, below: int | None = None) -> DataFrame:
        """Each order's rows and marker from the latest version that touched it."""
        schema = StructType.fromDDL(f"{FACT_SCHEMA}, _touched boolean")
        newest = F.max(VERSION).over(Window.partitionBy("SalesOrderID"))
        rows = self.fact.scan("fact_sales", schema, below).withColumn("_newest", newest)
        return rows.where(F.col(VERSION) == F.col("_newest")).drop(VERSION, "_newest")

    def current_fact(self) -> DataFrame:
        """The fact as of the last committed refresh: each order's rows from the latest version that touched it.

        A fact delta holds the rebuilt rows of the orders a batch touched and
        one marker row per touched order (``_touched``), so an order whose
        lines all disappeared is still replaced.
        """
        return self._stored_fact().where(~F.col("_touched")).drop("_touched")

    def compact(self, table: str, level: int) -> None:
        """Merge a silver table's versions below ``level`` into its part of the next version."""
        self.write_silver(table, self._latest_by_block(table, self._versions(table, level)))

    @staticmethod
    def _for_both(write: Callable[[str], None]) -> None:
        """Write both order tables at the same time, as small batches leave most cores idle."""
        with ThreadPoolExecutor(len(ORDER_TABLES)) as pool:
            list(pool.map(write, ORDER_TABLES))

    def upsert(self, batch: Batch) -> None:
        """Merge a batch into the silver order tables by key under the latest-row rule."""
        raw = dict(zip(ORDER_TABLES, (batch.header, batch.detail)))
        self._for_both(lambda table: self.write_silver(table, self.conformed(table, raw[table])))
        self.silver.commit(batch.batch_id, DELTA)
        if level := self.silver.due(self.compact_every):
            self._for_both(lambda table: self.compact(table, level))
            self.silver.commit(batch.batch_id, str(level))

    @contextmanager
    def _touched(self, batches: list[Batch]) -> Iterator[Touched]:
        """The orders of ``batches`` with their stored rows, kept in a passing folder while the batches are applied.

        Silver is searched once for all of them. What the batches then add to it is read from their deltas.
        """
        folder = state_path(self.spark, "touched-orders", uuid.uuid4().hex)

        def kept(rows: DataFrame, name: str) -> DataFrame:
            rows.write.partitionBy(BATCH).parquet(f"{folder}/{name}")
            return self.spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

        ids = [
            rows.select(F.lit(batch.batch_id).cast("bigint").alias(BATCH), "SalesOrderID")
            for batch in batches
            for rows in (batch.header, batch.detail)
        ]
        try:
            keys = kept(reduce(DataFrame.unionByName, ids).distinct(), "keys")
            blocks: dict[int, list[int]] = {batch.batch_id: [] for batch in batches}
            for batch_id, block in keys.where("SalesOrderID IS NOT NULL").select(BATCH, self._block()).distinct().collect():
                blocks[batch_id].append(block)
            searched = sorted({block for found in blocks.values() for block in found})
            stored = {}
            for table in ORDER_TABLES:
                rows = self._versions(table).where(F.col(BLOCK).isin(searched)).join(keys, "SalesOrderID")
                stored[table] = kept(rows.hint("rebalance", BATCH), table)
            yield Touched(keys, blocks, stored, self.silver.next_seq())
        finally:
            discard(self.spark, folder)

    def refresh_fact(self, batch: Batch) -> None:
        """Replace the fact rows of every order the batch touched, rebuilt from current silver."""
        with self._touched([batch]) as touched:
            self._refresh_fact(batch.batch_id, touched)

    def _refresh_fact(self, batch_id: int, touched: Touched) -> None:
        this_batch = F.col(BATCH) == batch_id
        keys = touched.keys.where(this_batch).drop(BATCH)

        def current(table: str) -> DataFrame:
            spec, stored = ENTITIES[table], touched.stored[table].where(this_batch).drop(BATCH)
            added = self._versions(table, since=touched.since).where(F.col(BLOCK).isin(touched.blocks[batch_id]))
            rows = stored.unionByName(added.join(keys, "SalesOrderID", "left_semi"))
            # Dealt by order, headers and lines meet in the fact without moving again.
            return latest_rows(rows, spec.key, spec.column_names, cluster_by=["SalesOrderID"], needed=READ_COLUMNS[table])

        rebuilt = build_fact_sales(current("sales_order_detail"), current("sales_order_header"))
        markers = keys.select(
            *[F.col(c) if c == "SalesOrderID" else F.lit(None).cast(t).alias(c) for c, t in _FACT_TYPES],
            F.lit(True).alias("_touched"),
        )
        self.fact.write("fact_sales", rebuilt.withColumn("_touched", F.lit(False)).unionByName(markers))
        self.fact.commit(batch_id, DELTA)
        if level := self.fact.due(self.compact_every):
            self.fact.write("fact_sales", self._stored_fact(level))
            self.fact.commit(batch_id, str(level))

    def apply(self, batches: list[Batch], refresh_fact: bool = True) -> None:
        """Apply batches in order, skipping those already committed (resume after a stop)."""
        done_silver = set(self.silver.committed())
        if not refresh_fact:
            for batch in batches:
                if batch.batch_id not in done_silver:
                    self.upsert(batch)
            return
        done_fact = set(self.fact.committed())
        pending = [batch for batch in batches if not {batch.batch_id} <= done_silver & done_fact]
        together = max(self.compact_every, 2)
        for start in range(0, len(pending), together):
            some = pending[start : start + together]
            with self._touched(some) as touched:
                for batch in some:
                    if batch.batch_id not in done_silver:
                        self.upsert(batch)
                    if batch.batch_id not in done_fact:
                        self._refresh_fact(batch.batch_id, touched)


def batches_by_modified_month(header: DataFrame, detail: DataFrame) -> list[Batch]:
    """Split order extracts into batches by calendar month of ModifiedDate (null first), oldest first.

    The extracts are written once by month below the session's checkpoint folder, so each batch
    reads its own month and not the whole extract. A batch's id is its month
    followed by a digest of its rows, so a later extract with other rows of the
    same month is a batch of its own, and only an identical one is skipped.
    """
    spark = header.sparkSession
    folder = state_path(spark, "monthly-batches", uuid.uuid4().hex)

    def by_month(df: DataFrame, table: str) -> DataFrame:
        month = F.coalesce(F.year("ModifiedDate") * 100 + F.month("ModifiedDate"), F.lit(0))
        dealt = df.withColumn(MONTH, month).hint("rebalance", MONTH)
        dealt.write.partitionBy(MONTH).parquet(f"{folder}/{table}")
        return spark.read.schema(dealt.schema).parquet(f"{folder}/{table}")

    def digests(df: DataFrame, table: str) -> DataFrame:
        row = F.pmod(F.xxhash64(F.lit(table), *[c for c in df.columns if c != MONTH]), F.lit(1_000_000_007))
        return df.groupBy(MONTH).agg(F.sum(row).alias("digest"))

    headers, details = by_month(header, "header"), by_month(detail, "detail")
    found = digests(headers, "header").unionByName(digests(details, "detail")).groupBy(MONTH).agg(F.sum("digest").alias("digest"))
    months = sorted((int(r[MONTH]), int(r["digest"]) % 10**12) for r in found.collect())
    return [
        Batch(m * 10**12 + digest, *(df.where(F.col(MONTH) == m).drop(MONTH) for df in (headers, details)))
        for m, digest in months
    ]

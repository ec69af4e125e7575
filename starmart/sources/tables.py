"""Reading the raw extracts stored as Parquet, one file or folder per entity.

``RawTables`` is a small accessor over a root folder: it hands out the raw,
conformed and star DataFrames lazily, so each job only plans what it uses and
Catalyst prunes columns and pushes filters into the Parquet scans.

``RawTables.of(spark, root)`` keeps one accessor per session and root, so jobs
run one after another share the already-built logical plans instead of
rebuilding them call by call. Only plans are shared, never data: every query
still reads the extracts when it runs. ``of`` looks at the folder each time and
starts a new accessor when files were added, replaced or removed.
"""

from __future__ import annotations

import weakref
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import conform as conform_ops
from starmart.operators import star
from starmart.specs import ENTITIES


def parquet_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw entity as stored, with the spec's column order."""
    df = spark.read.parquet(parquet_path(root, name))
    spec = ENTITIES.get(name)
    return df.select(*spec.column_names) if spec else df


def _folder_state(spark: SparkSession, root: str) -> list[tuple[str, int, int, int]]:
    """Name, time, file count and bytes of every extract; it changes when the files do."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    state = []
    for entry in fs.listStatus(path):
        count, size = 1, entry.getLen()
        if entry.isDirectory():
            content = fs.getContentSummary(entry.getPath())
            count, size = content.getFileCount(), content.getLength()
        state.append((entry.getPath().getName(), entry.getModificationTime(), count, size))
    return sorted(state)


class RawTables:
    """Lazy access to one folder of raw extracts and everything derived from it."""

    _shared: "weakref.WeakKeyDictionary[SparkSession, dict[str, tuple[list, RawTables]]]" = weakref.WeakKeyDictionary()

    def __init__(self, spark: SparkSession, root: str, lenient: bool = False):
        self.spark = spark
        self.root = root
        self.lenient = lenient
        self._raw: dict[str, DataFrame] = {}
        self._conformed: dict[tuple, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "RawTables":
        per_session = cls._shared.setdefault(spark, {})
        state = _folder_state(spark, root)
        if root not in per_session or per_session[root][0] != state:
            per_session[root] = (state, cls(spark, root))
        return per_session[root][1]

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.root, name)
        return self._raw[name]

    def conformed(self, name: str, needed: tuple[str, ...] | None = None) -> DataFrame:
        """The conformed entity, with all columns or only the ``needed`` ones."""
        if (name, needed) not in self._conformed:
            self._conformed[name, needed] = conform_ops.conform(name, self.raw(name), self.lenient, needed)
        return self._conformed[name, needed]

    @cached_property
    def star(self) -> star.Star:
        return star.build_star(lambda name: self.conformed(name, star.READ_COLUMNS.get(name)))

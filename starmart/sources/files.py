"""Raw extract files: discovery, inventory with fingerprints, and the manifest check.

Listing is metadata work that Spark's own file index also does on the driver:
the Hadoop ``FileSystem`` of the root lists regular files recursively with
their length and modification time (folders are not rows). Content
fingerprints are computed on the executors, one task per file, by the
``binaryFile`` source and ``md5``. Files it cannot take, very large ones
and those whose names start with ``.`` or ``_``, are read there in pieces. Any Hadoop-compatible root works;
reading in pieces needs one that Arrow opens as well (local paths, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, relative_path string, file_name string, size_bytes bigint, modified_ms bigint"


class MissingFilesError(RuntimeError):
    """Required extract files are missing or empty, or no extract exists at all."""


def _fs_and_root(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    return fs, fs.makeQualified(path)


#: The ``binaryFile`` source holds a file in one row, so larger files are read as a stream.
MAX_ROW_BYTES = 256 * 1024 * 1024
PIECE_BYTES = 8 * 1024 * 1024


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every regular file below ``root`` at any depth, with size and modification time."""
    fs, qualified = _fs_and_root(spark, root)
    base = qualified.toString().rstrip("/") + "/"
    rows = []
    if fs.exists(qualified):
        it = fs.listFiles(qualified, True)
        while it.hasNext():
            status = it.next()
            if not status.isFile():
                continue
            full = status.getPath().toString()
            rel = full[len(base):] if full.startswith(base) else status.getPath().getName()
            rows.append((full, rel, status.getPath().getName(), int(status.getLen()), int(status.getModificationTime())))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def discover_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """(relative_path, file_name) of every ``*.csv`` file below ``root`` (case-sensitive); raises if none."""
    found = list_files(spark, root).where(F.col("file_name").endswith(".csv"))
    if found.isEmpty():
        raise MissingFilesError(f"no CSV extract found under {root}")
    return found.select("relative_path", "file_name")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """(relative_path, size_bytes, modified, fingerprint) of every file below ``root``.

    The fingerprint is the lower-case hex MD5 of the file's bytes; empty files,
    which the ``binaryFile`` source skips, get the MD5 of no bytes.
    """
    listing = list_files(spark, root)
    by_row = (F.col("size_bytes") <= MAX_ROW_BYTES) & ~F.col("file_name").rlike("^[._]")
    files = listing.where("size_bytes > 0").select("path", by_row.alias("by_row")).collect()
    in_pieces = [(r["path"],) for r in files if not r["by_row"]]
    digests = (
        spark.createDataFrame(in_pieces, "_p string")
        .repartition(max(len(in_pieces), 1))
        .mapInArrow(_streamed_md5, "_p string, _md5 string")
    )
    in_rows = [r["path"] for r in files if r["by_row"]]
    if in_rows:
        read = spark.read.format("binaryFile").load(in_rows)
        digests = digests.unionByName(read.select(F.col("path").alias("_p"), F.md5("content").alias("_md5")))
    listing = listing.join(digests, listing["path"] == digests["_p"], "left")
    return listing.select(
        "relative_path",
        "size_bytes",
        F.timestamp_millis("modified_ms").alias("modified"),
        F.coalesce(F.col("_md5"), F.when(F.col("size_bytes") == 0, F.md5(F.lit("")))).alias("fingerprint"),
    )


def _streamed_md5(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MD5 of files read in small pieces, whatever their size."""
    for batch in batches:
        digests = []
        for path in batch.column(0).to_pylist():
            system, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
            digest = hashlib.md5()
            with system.open_input_stream(name, compression=None) as stream:
                while piece := stream.read(PIECE_BYTES):
                    digest.update(piece)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())], names=["_p", "_md5"])


def validate_extract(spark: SparkSession, path: str) -> int:
    """Size of the file at ``path``; raises when it is absent, not a regular file, or empty."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise MissingFilesError(f"extract not found: {path}")
    status = fs.getFileStatus(p)
    if not status.isFile():
        raise MissingFilesError(f"extract is not a file: {path}")
    if status.getLen() == 0:
        raise MissingFilesError(f"extract is empty: {path}")
    return int(status.getLen())


def default_manifest(entities: Iterable[str]) -> list[str]:
    """The required extract of each entity: ``raw/<entity>/<entity>.csv``."""
    return [f"raw/{e}/{e}.csv" for e in entities]


def manifest_check(spark: SparkSession, root: str, manifest: list[str], strict: bool = True) -> DataFrame:
    """Mark each required path 'found' (non-empty file), 'empty' (zero bytes) or 'missing'.

    Paths compare exactly; a folder at a required path is missing. With
    ``strict`` the check raises after building the report, naming every entry
    that is not found.
    """
    required = spark.createDataFrame([(p,) for p in dict.fromkeys(manifest)], "relative_path string")
    listing = list_files(spark, root).select("relative_path", "size_bytes")
    report = required.join(listing, "relative_path", "left").select(
        "relative_path",
        F.when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("found")
        .alias("status"),
    )
    if strict:
        bad = [(r["relative_path"], r["status"]) for r in report.where("status <> 'found'").collect()]
        if bad:
            detail = ", ".join(f"{p} ({s})" for p, s in sorted(bad))
            raise MissingFilesError(f"required extracts not usable under {root}: {detail}")
    return report

"""Streaming ingestion of CSV extracts from a landing folder into bronze.

Each entity's landing folder is watched by the streaming file source, so every file is
picked up exactly once and the checkpoint remembers which files were read. ``foreachBatch``
reads a micro-batch's files with the entity's declared text schema, large ones in many
tasks, writes each attempt into its own folder and then records it in a commit
marker; readers take exactly one committed attempt per micro-batch, so a
micro-batch that Spark replays after a crash is neither lost nor counted
twice, and no earlier output is ever deleted. A file whose rows have the wrong
field count fails the parse (``FAILFAST``); the failing micro-batch commits
nothing and the query stops with an error naming the file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.bronze import read_extract
from starmart.specs import ENTITIES

#: What Spark's ``binaryFile`` source tells of a file.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The paths of the files arriving in ``landing``; their content is not read."""
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return files.load(landing).select("path")


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def ingest_extract_stream(
    spark: SparkSession,
    landing: str,
    entity: str,
    bronze_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Process every file that has arrived in ``landing`` (available-now trigger), then stop."""
    root = bronze_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        paths = [r["path"] for r in batch.collect()]
        if not paths:
            return
        out = read_extract(spark, paths, ENTITIES[entity]).withColumn("_ingested_at", F.current_timestamp())
        out.write.mode("errorifexists").parquet(f"{root}/_batch={batch_id}/attempt={attempt}")
        fs, marker = _fs(spark, f"{root}/_commits/{batch_id:012d}-{attempt}")
        fs.create(marker, False).close()

    (
        read_file_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_streamed_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze rows of a streamed entity: one committed attempt per micro-batch.

    The checkpoint fixes which files a micro-batch reads, so every committed
    attempt of it holds the same rows and any one of them may be taken.
    """
    root = bronze_path.rstrip("/")
    fs, commits = _fs(spark, f"{root}/_commits")
    chosen: dict[str, str] = {}
    if fs.exists(commits):
        for status in sorted(fs.listStatus(commits), key=lambda st: st.getPath().getName()):
            batch_id, _, attempt = status.getPath().getName().partition("-")
            chosen.setdefault(batch_id, attempt)
    paths = [f"{root}/_batch={int(b)}/attempt={a}" for b, a in sorted(chosen.items())]
    if not paths:
        raise FileNotFoundError(f"no committed micro-batch under {root}")
    return spark.read.option("basePath", root).parquet(*paths)


def bronze_file_counts(spark: SparkSession, bronze_paths: dict[str, str]) -> DataFrame:
    """(table_name, source_file, row_count) over the streamed bronze tables."""
    parts = [
        read_streamed_bronze(spark, path)
        .groupBy("_source_file")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(entity).alias("table_name"), F.col("_source_file").alias("source_file"), "row_count")
        for entity, path in bronze_paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

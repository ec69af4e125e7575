"""Files to bronze: strict CSV scans into text tables, one per entity.

Extracts are headerless CSV, quoted with ``"`` (inner quotes doubled), fields
may span lines, and an empty unquoted field is null while ``""`` is the empty
string. Every column is read as text under the entity's declared column list,
so values are kept exactly as extracted (no inference turns ``00123`` into
``123``). ``FAILFAST`` makes a row with another field count, or any malformed
row, fail the job with the file named in the error.

Spark gives a multi-line CSV file to one task. Larger files are therefore cut between
records (``starmart.sources.csv_pieces``) and parsed by the same rules in many tasks.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import csv_pieces
from starmart.sources.catalog import (
    Layers,
    ensure_database,
    switch_to,
    table_counts,
    unpublished,
    with_audit_time,
    write_version,
)
from starmart.specs import ENTITIES, EntitySpec

# Marker that never occurs in extracts: with it as the null token, an empty
# unquoted field reads as null and a quoted "" stays the empty string.
NULL_MARKER = "\u0001"


class EmptyExtractError(RuntimeError):
    """An entity's extract has no rows."""


class ExtractFormatError(RuntimeError):
    """A record of an extract does not parse into the entity's declared fields."""


_COMPRESSED = re.compile(r"\.(gz|bz2|deflate|snappy|lz4|zst)$")
_FILE_IN_ERROR = re.compile(r"reading file (\S+?)\.?\s")


def _format_error(entity: str, spec: EntitySpec, error: Exception) -> ExtractFormatError:
    found = _FILE_IN_ERROR.search(str(error))
    where = found.group(1) if found else "one of its files"
    return ExtractFormatError(
        f"{entity}: a record in {where} is malformed or does not have the {len(spec.columns)} declared fields"
    )


CSV_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_reader(spark: SparkSession, schema):
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST")


def read_extract(
    spark: SparkSession, path: str | list[str], spec: EntitySpec, piece_bytes: int = csv_pieces.PIECE_BYTES
) -> DataFrame:
    """An entity's CSV extract (files or a folder of files) as text columns plus ``_source_file``.

    Files larger than ``piece_bytes`` are read by several tasks, unless they are compressed.
    """
    listed = spark.read.format("binaryFile").load(path).select("path", F.col("_metadata.file_path").alias("uri"), "length")
    files = listed.collect()
    cut = [f["length"] > piece_bytes and not _COMPRESSED.search(f["path"]) for f in files]
    large = [(f["uri"], f["length"]) for f, several in zip(files, cut) if several]
    small = [f["path"] for f, several in zip(files, cut) if not several]
    if not large:
        return _read_whole(spark, path, spec)
    rows = _read_in_pieces(spark, large, spec, piece_bytes)
    return rows.unionByName(_read_whole(spark, small, spec)) if small else rows


def _read_whole(spark: SparkSession, path: str | list[str], spec: EntitySpec) -> DataFrame:
    return csv_reader(spark, spec.text_schema()).csv(path).withColumn("_source_file", F.col("_metadata.file_path"))


def _read_in_pieces(spark: SparkSession, files: list[tuple[str, int]], spec: EntitySpec, piece_bytes: int) -> DataFrame:
    lines = csv_pieces.records(spark, files, piece_bytes)
    # As in files read whole, a line break within a field becomes "\n" where lines end in "\r\n".
    crlf, lf = F.lit("\r\n"), F.lit("\n")
    text = F.when(F.endswith("record", crlf), F.replace("record", crlf, lf)).otherwise(F.col("record"))
    records = lines.withColumn("record", F.rtrim(text, crlf)).where("record <> ''")
    source = F.get(F.array(*[F.lit(uri) for uri, _ in files]), F.col("file"))
    fields = ", ".join(f"`{c}` string" for c in [*spec.column_names, "_malformed"])
    parsed = F.from_csv("record", fields, {**CSV_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"})
    error = F.raise_error(F.concat(F.lit("MALFORMED record while reading file "), "_source_file", F.lit(" ")))
    rows = records.select(source.alias("_source_file"), parsed.alias("_row"))
    checked = rows.select("_source_file", F.when(F.col("_row._malformed").isNull(), F.col("_row")).otherwise(error).alias("_row"))
    return checked.select(*[F.col("_row")[c].alias(c) for c in spec.column_names], "_source_file")


def extract_path(raw_root: str, entity: str) -> str:
    return f"{raw_root.rstrip('/')}/raw/{entity}"


def bronze_load(
    spark: SparkSession,
    raw_root: str,
    layers: Layers = Layers(),
    run_ts: dt.datetime | None = None,
    entities: list[str] | None = None,
) -> DataFrame:
    """Load every entity's extracts into ``<bronze>.<entity>``; return (table_name, row_count).

    Every extract is parsed once, into a new version of its table in shared storage, and the
    catalog shows none of them before all are written. A malformed file or an empty entity thus
    stops the load with the published tables as they were, and what it wrote is removed.
    """
    run_ts = run_ts or dt.datetime.now()
    names = entities or list(ENTITIES)
    with unpublished(spark) as versions:
        for name in names:
            df = with_audit_time(read_extract(spark, extract_path(raw_root, name), ENTITIES[name]), "_ingested_at", run_ts)
            try:
                versions[name] = write_version(df, f"{layers.bronze}.{name}", layers.table_format)
            except Exception as error:
                if "MALFORMED" not in str(error):
                    raise
                raise _format_error(name, ENTITIES[name], error) from error
        empty = [name for name, version in versions.items() if not version.rows]
        if empty:
            raise EmptyExtractError(f"empty extract for: {', '.join(empty)}")
    ensure_database(spark, layers.bronze, layers.comments["bronze"])
    for version in versions.values():
        switch_to(spark, version)
    return table_counts(spark, [(n, f"{layers.bronze}.{n}") for n in names])


def typed_bronze(spark: SparkSession, layers: Layers = Layers()):
    """A lookup of bronze tables cast back to their declared types (input to silver)."""
    from starmart.operators.conform import type_bronze
    from starmart.sources.catalog import read_layer_table

    def lookup(name: str) -> DataFrame:
        return type_bronze(ENTITIES[name], read_layer_table(spark, f"{layers.bronze}.{name}"))

    return lookup

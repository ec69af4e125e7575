"""Web archives (WARC): writing records through Spark and reading damaged files.

An archive is a sequence of gzip members with one record each. Pages whose
payload another page already carries become revisit records that name it.

The reader checks every member and record. After a failed check it searches for
the next valid gzip member or ``WARC/`` version line, goes on from there, and
reports the bytes it skipped as a gap. A gzip member may hold many records; of a damaged
one the sound records are kept. It reads compressed and plain archives.
One task reads one file, so ``write`` keeps files near one size.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are stored again instead of being referred to.
REVISIT_MIN_BYTES = 100
#: Payload bytes after which a task goes on with a new file, on average.
ARCHIVE_BYTES = 128_000_000

_DATE = "2000-01-01T00:00:00Z"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_RECORDS = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("gap", pa.string()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_SCHEMA = "file string, offset long, length long, gap string, record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def write(pages: DataFrame, path: str) -> None:
    """Writes a record for every row (id string, uri string, payload binary) to a new folder.

    Of the rows that share a payload of at least ``REVISIT_MIN_BYTES`` bytes, the
    first by ``order`` (any sortable column) is the response and the others revisit
    it. Rows that also share the smallest ``order`` are all responses. Null payloads
    are empty; a null ``order`` never comes first unless the payload has no other.
    """
    compressed = pages.select("order", "id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")).mapInArrow(
        _compressed, "order long, id string, uri string, digest string, size long, member binary"
    )
    shared = (
        pages.select("order", "id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
        .where(F.col("size") >= REVISIT_MIN_BYTES)
        .groupBy("digest")
        .agg(F.min_by("id", "order").alias("first_id"), F.min("order").alias("first_order"), F.count("*").alias("copies"))
        .where("copies > 1 and first_order is not null")
        .drop("copies")
    )
    records = compressed.join(shared, "digest", "left").withColumn(
        "first_id", F.when(F.col("order").eqNullSafe(F.col("first_order")), None).otherwise(F.col("first_id"))
    )
    members = records.select("id", "uri", "digest", "size", "first_id", "member").mapInArrow(_members, "member binary")
    separator = _EMPTY_MEMBER.decode("latin-1")
    mean = pages.agg(F.avg(F.octet_length("payload"))).first()[0] or 1
    members.select(F.col("member").cast("string")).write.options(
        lineSep=separator, encoding="ISO-8859-1", maxRecordsPerFile=max(1, round(ARCHIVE_BYTES / mean))
    ).text(path)


def _header(record_id: str, uri: str, digest: str, size: int, refers_to: str | None) -> tuple[bytes, bytes]:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    length = len(http) + (size if refers_to is None else 0)
    return ("\r\n".join([*lines, f"Content-Length: {length}"]) + "\r\n\r\n").encode(), http


def _clean(value: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value or "")


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's response record as a gzip member."""
    for batch in batches:
        digests, sizes, members = [], [], []
        for record_id, uri, payload in zip(*(batch.column(c).to_pylist() for c in ("id", "uri", "payload"))):
            digests.append(hashlib.sha256(payload).hexdigest())
            sizes.append(len(payload))
            head, http = _header(_clean(record_id), _clean(uri), digests[-1], sizes[-1], None)
            members.append(gzip.compress(head + http + payload + b"\r\n\r\n", 6, mtime=0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("order"), batch.column("id"), batch.column("uri"), pa.array(digests, pa.string()), pa.array(sizes, pa.int64()), pa.array(members, pa.binary())],
            names=["order", "id", "uri", "digest", "size", "member"],
        )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Response members as they are, revisit records for pages whose payload is stored elsewhere."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["first_id"] is None:
                out.append(row["member"])
                continue
            head, http = _header(_clean(row["id"]), _clean(row["uri"]), row["digest"], row["size"], _clean(row["first_id"]))
            out.append(gzip.compress(head + http + b"\r\n\r\n", 6, mtime=0))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every gap of the archives below ``path``.

    A record has a null ``gap``; for a gap that column says what failed, and
    ``offset`` and ``length`` give the bytes of the file that were passed over.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(_read_batches, _SCHEMA)


def records(archive: DataFrame) -> DataFrame:
    return archive.where("gap is null").drop("gap")


def gaps(archive: DataFrame) -> DataFrame:
    return archive.where("gap is not null").select("file", "offset", "length", "gap")


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            name, content = batch.column(0)[i].as_py(), memoryview(batch.column(1)[i].as_buffer())
            rows, held = [], 0
            for row in salvaged(content):
                rows.append({"file": name} | row)
                held += len(row.get("payload") or b"")
                if held > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)


def salvaged(content) -> Iterator[dict]:
    """Records and gaps of one archive, in file order.

    The records of a damaged gzip member come before the gap that names the damage. A gap inside a
    readable member has the member's place in the file, and says which unpacked bytes are lost.
    """
    data = bytes(content)
    at, bad_from, reason = 0, None, ""
    while at < len(data):
        found, size, failed = _member(data, at) if data.startswith(_MAGIC, at) else _plain(data, at)
        if found and bad_from is not None:
            yield {"offset": bad_from, "length": at - bad_from, "gap": reason}
            bad_from = None
        yield from ({"offset": at, "length": size} | row for row in found)
        if failed:
            if bad_from is None:
                bad_from, reason = at, failed
            at = _next_start(data, at + 1, at + size if found else 0)
        else:
            at += size
    if bad_from is not None:
        yield {"offset": bad_from, "length": len(data) - bad_from, "gap": reason}


def _next_start(data: bytes, at: int, plain_from: int) -> int:
    """The next gzip member from ``at`` on or version line from ``plain_from`` on.

    Version lines in what was unpacked belong to records that are known already.
    """
    member = data.find(_MAGIC, at)
    line = _VERSION.search(data, max(at, plain_from), member if member >= 0 else len(data))
    return line.start() if line else member if member >= 0 else len(data)


def _member(data: bytes, at: int) -> tuple[list[dict], int, str]:
    """The records and inner gaps of the gzip member at a position, its size, and what ended it early."""
    text, size, failed = _unpacked(data, at)
    found, inner = [], 0
    while inner < len(text):
        rows, step, wrong = _plain(text, inner)
        if wrong:
            line = _VERSION.search(text, inner + 1)
            step = (line.start() if line else len(text)) - inner
            if not failed or line:
                rows = [{"gap": f"unpacked bytes {inner} to {inner + step}: {wrong}"}]
        found += rows
        inner += step
    return found if any("gap" not in row for row in found) or not failed else [], size, failed


def _unpacked(data: bytes, at: int) -> tuple[bytes, int, str]:
    """As much of a gzip member as can be unpacked, the bytes that took, and what ended it early."""
    unpack, parts, position = zlib.decompressobj(31), [], at
    step = 262_144
    while not unpack.eof and position < len(data):
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[position : position + step]))
            position += step
        except zlib.error as error:
            if step == 1:
                return b"".join(parts), position - at, f"gzip member: {error}"
            unpack, step = before, step // 512 or 1  # again in smaller steps, up to the damage
    if not unpack.eof:
        return b"".join(parts), len(data) - at, "gzip member: cut short"
    return b"".join(parts), min(position, len(data)) - len(unpack.unused_data) - at, ""


def _plain(data: bytes, at: int) -> tuple[list[dict], int, str]:
    """The uncompressed record at a position, as ``_member`` returns it."""
    version = _VERSION.match(data, at)
    if not version:
        return [], 0, "no version line"
    split = re.compile(rb"\r?\n\r?\n").search(data, version.end() - 1)
    if not split:
        return [], 0, "header: cut short"
    fields = {}
    for line in data[version.end() : split.start()].decode("utf-8", "replace").splitlines():
        name, colon, value = line.partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return [], 0, "header: no content length"
    end = split.end() + int(length)
    if end > len(data):
        return [], 0, "block: cut short"
    block = data[split.end() : end]
    close = re.compile(rb"(?:\r?\n){2}").match(data, end)
    if not close and end < len(data):
        return [], 0, "block: no record end"
    kind, payload, stated = fields.get("warc-type", ""), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        stated = int(told[1]) if told and kind == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if kind != "revisit" and len(digest) == 64 and hashlib.sha256(payload).hexdigest() != digest:
        return [], 0, "payload: wrong digest"
    row = {
        "record_id": _name(fields.get("warc-record-id")),
        "record_type": kind,
        "refers_to": _name(fields.get("warc-refers-to")),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": digest or None,
        "payload_bytes": stated,
        "payload": None if kind == "revisit" else payload,
    }
    return [row], (close.end() if close else end) - at, ""


def _name(value: str | None) -> str | None:
    return value.strip("<>").removeprefix("urn:page:") if value else None

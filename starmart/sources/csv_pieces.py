"""Large CSV files read by many tasks, although their fields may hold line breaks.

Spark gives a file with multi-line records to one task. Here a first job looks at
equal ranges of the file and notes the quotes in each and where its first lines end. A
line break ends a record only after an even number of quotes, so these few numbers tell
where records start. The file is then cut there, each task reads one piece, and
Spark's CSV parser takes its records. Arrow must be able to open the file (local
paths, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

PIECE_BYTES = 64 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024
QUOTE, BREAK = ord('"'), ord("\n")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

#: A part of a file: its place in the list of files, its URI, first byte and end.
Piece = tuple[int, str, int, int]


def records(spark: SparkSession, files: list[tuple[str, int]], piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(file, record) of every CSV record of ``files``, given as URI and size; ``file`` counts them from 0."""
    ranges = [
        (number, uri, start, min(start + piece_bytes, size))
        for number, (uri, size) in enumerate(files)
        for start in range(0, size, piece_bytes)
    ]
    found = _by_piece(spark, ranges, _line_ends, "piece int, quotes bigint, outside bigint, inside bigint").collect()
    pieces = _cut(files, ranges, {r["piece"]: r for r in found})
    return _by_piece(spark, pieces, _piece_records, "file int, record string")


def _by_piece(spark: SparkSession, pieces: list[Piece], read: Callable, schema: str) -> DataFrame:
    """One task per piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                yield from read(number, *pieces[number])

    return spark.range(0, len(pieces), 1, len(pieces)).mapInArrow(run, schema)


def _cut(files: list[tuple[str, int]], ranges: list[Piece], found: dict) -> list[Piece]:
    starts: dict[int, list[int]] = {number: [0] for number in range(len(files))}
    quotes = 0
    for i, (number, _, start, _) in enumerate(ranges):
        quotes = 0 if start == 0 else quotes
        first = found[i]["inside" if quotes % 2 else "outside"]
        if start > 0 and first is not None and first < files[number][1]:
            starts[number].append(first)
        quotes += found[i]["quotes"]
    return [
        (number, files[number][0], start, end)
        for number, cuts in starts.items()
        for start, end in zip(cuts, [*cuts[1:], files[number][1]])
    ]


def _blocks(uri: str, start: int, end: int) -> Iterator[bytes]:
    system, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    with system.open_input_file(name) as file:
        file.seek(start)
        while start < end and (block := file.read(min(BLOCK_BYTES, end - start))):
            start += len(block)
            yield block


def _line_breaks(data: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of quotes, places of line breaks, and whether an odd number of quotes precedes each."""
    values = np.frombuffer(data, np.uint8)
    quotes, breaks = np.flatnonzero(values == QUOTE), np.flatnonzero(values == BREAK)
    return len(quotes), breaks, np.searchsorted(quotes, breaks) % 2 == 1


def _line_ends(piece: int, _file: int, uri: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    """The quotes of a range, and the byte after its first line break for either state at its start."""
    seen, first = 0, {False: None, True: None}
    for block in _blocks(uri, start, end):
        quotes, breaks, odd = _line_breaks(block)
        for state in (False, True):
            ends = breaks[odd == (state != (seen % 2 == 1))]
            if first[state] is None and len(ends):
                first[state] = start + int(ends[0]) + 1
        seen, start = seen + quotes, start + len(block)
    # A line break ends a record if the quotes before it, in the range and ahead of it, are even together.
    row = {"piece": [piece], "quotes": [seen], "outside": [first[False]], "inside": [first[True]]}
    kinds = {"piece": pa.int32(), "quotes": pa.int64(), "outside": pa.int64(), "inside": pa.int64()}
    yield pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for k, v in row.items()], names=list(row))


def _piece_records(_piece: int, file: int, uri: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    """The records of a piece that starts with one, each with its line break."""
    rest = b""
    for number, block in enumerate(_blocks(uri, start, end)):
        data = block.removeprefix(BYTE_ORDER_MARK) if start == number == 0 else rest + block
        _, breaks, odd = _line_breaks(data)
        ends = breaks[~odd] + 1
        if len(ends):
            yield _as_batch(file, data, ends)
        rest = data[int(ends[-1]):] if len(ends) else data
    if rest:
        yield _as_batch(file, rest, np.array([len(rest)]))


def _as_batch(file: int, data: bytes, ends: np.ndarray) -> pa.RecordBatch:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data[: int(ends[-1])]))
    numbers = pa.array(np.full(len(ends), file, np.int32))
    return pa.RecordBatch.from_arrays([numbers, texts], names=["file", "record"])

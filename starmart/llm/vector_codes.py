"""Short codes for vectors: the nearest entry of a small codebook for each part of a vector.

Components are whole numbers, vectors are cut into equal parts, and every part position has a
codebook that starts as parts of the first vectors and moves to the mean of what it codes.

The nearest entry is found with bit masks. For each dimension the entries are sorted by
their coordinate, and every place in that order keeps the mask of the entries before it. A range
of coordinates within a radius is then the difference of two masks, and the AND over all
dimensions holds the entries inside a box around the part. Once the best of them is no further
than the radius, no entry outside the box can be nearer; other parts go on with a larger one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Whole components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 26


class Codebook:
    """The entries of one part position; at most 64, so that a mask is one number."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.before = np.concatenate((np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)))
        apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        nearest = np.where(apart > 0, apart, apart.max()).min(axis=1)
        self.radius = int(np.sqrt(np.median(nearest))) + 1

    def inside(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part the mask of the entries within ``radius`` in every dimension."""
        mask = np.full(len(parts), ~np.uint64(0))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            mask &= self.before[high, d] ^ self.before[low, d]
        return mask

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each part's nearest entry, the lowest of equals, and its squared distance."""
        code, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        open_rows, radius = np.arange(len(parts)), np.full(len(parts), self.radius, np.int64)
        while len(open_rows):
            mask = self.inside(parts[open_rows], radius)
            row, entry = np.nonzero(np.unpackbits(mask.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            distance = ((parts[open_rows[row]] - self.entries[entry]) ** 2).sum(axis=1)
            some, first = np.unique(row, return_index=True)
            best = np.full(len(open_rows), -1, np.int64)
            if len(some):
                best[some] = np.minimum.reduceat(distance, first)
            chosen = np.flatnonzero(distance == best[row])[::-1]  # the last write to a row is its lowest entry
            code[open_rows[row[chosen]]] = entry[chosen]
            error[open_rows] = best
            wide = (best < 0) | (best > radius**2)
            # A found entry's distance reaches all that could be nearer; an empty box says nothing.
            radius = np.where(best < 0, radius * 2, np.ceil(np.sqrt(np.maximum(best, 0))).astype(np.int64) + 1)[wide]
            open_rows = open_rows[wide]
        return code, error


def sound(vectors: DataFrame) -> DataFrame:
    """vec_id, vector and label of the rows whose vector is not empty and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label")
    return rows.where((F.size("vector") > 0) & F.forall("vector", finite))


def encoded(vectors: DataFrame) -> tuple[DataFrame, list[Codebook]]:
    """vec_id, label, code and error of every sound vector (vec_id, embedding, label), and the codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance to the
    coded vector in units of 1 / SCALE. Codebooks start from the vectors with the smallest
    vec_id; of repeated ids, from the smaller vector. The first of them also sets the number of
    components; vectors of another length are left out. If PARTS does not divide
    that number, zeros fill the last part. Repeated rows are coded each time. Without any sound
    vector there are no codebooks and no rows.
    """
    rows = sound(vectors)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").first()
    if first is None:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    alike = rows.where(F.size("vector") == len(first["vector"]))
    start = alike.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    cut = _parts(start.column("vector").combine_chunks())
    books = [Codebook(cut[:, p]) for p in range(PARTS)]
    for _ in range(ROUNDS):
        books = _moved(alike, books)
    kind = dict(vectors.dtypes)
    return alike.mapInArrow(_coder(books), f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long"), books


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all components in decimal, comma-joined, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()


def _parts(column: pa.Array) -> np.ndarray:
    """Whole components by vector, part and place."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    width = -(-whole.shape[1] // PARTS)
    return np.pad(whole, ((0, 0), (0, width * PARTS - whole.shape[1]))).reshape(len(column), PARTS, width)


def _moved(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """The codebooks with every used entry moved to the mean of its parts, rounded down.

    Tasks send one sum for every entry and component, whatever the number of vectors.
    """
    entries, width = books[0].entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                cut = _parts(batch.column("vector"))
                for p, book in enumerate(books):
                    code = book.nearest(cut[:, p])[0]
                    np.add.at(sums[p], code, np.pad(cut[:, p], ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "total"])

    totals = np.zeros(PARTS * entries * (width + 1), np.int64)
    for row in vectors.select("vector").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        totals[row["cell"]] = row["total"]
    totals = totals.reshape(PARTS, entries, width + 1)
    used = totals[:, :, -1:] > 0
    means = totals[:, :, :-1] // np.maximum(totals[:, :, -1:], 1)
    return [Codebook(np.where(used[p], means[p], book.entries)) for p, book in enumerate(books)]


def _coder(books: list[Codebook]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cut = _parts(batch.column("vector"))
            found = [book.nearest(cut[:, p]) for p, book in enumerate(books)]
            digits = np.stack([code for code, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            error = np.sum([error for _, error in found], axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(error)], names=["vec_id", "label", "code", "error"])

    return run

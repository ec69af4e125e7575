"""Ranked search by words, with sketches that bound every score from above.

The index keeps, for each document, its distinct terms with their counts and a sketch: a few
rows of cells, where every term's count goes into one cell per row and a cell keeps the largest.
More occurrences never lower a term's score, so the smallest of a term's cells bounds what
the term can add to the document's score.

A search looks up the terms of many queries at once, which gives a bound for every query and
document. Documents are then scored exactly from the highest bound down, until the next bound is
below the lowest score that still counts. Nothing is left out by the bounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.llm.words import ALPHANUMERIC, chunks, words

#: Rows of cells in a sketch, and cells in a row for each distinct term at least.
ROWS = 4
CELLS_PER_TERM = 2
#: Queries whose terms are looked up together, and documents for which that happens at once.
QUERY_BLOCK = 256
DOCUMENT_BLOCK = 512
#: Results of a query are first merged within so many groups of documents.
MERGE_GROUPS = 64

_INDEX = "doc_id long, size long, terms binary, counts binary, sketch binary"
_NO_ID = np.iinfo(np.int64).max


def index(documents: DataFrame) -> DataFrame:
    """doc_id, size (terms with repeats), terms, counts and sketch of every document.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
    lower-cased; null and blank texts have none. Repeated documents get a row each. The index is
    written to shared storage; rows of later documents can be added by a union.
    """
    built = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_indexed, _INDEX)
    return stored(built, "search-index", compression="zstd")


def search(indexed: DataFrame, queries: DataFrame, best: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents for every query (item_id, text).

    A term that N documents' worth of index holds in df of them weighs
    w = floor(1000 ln((2N + 2) / (2df + 1))); documents without terms do not count to N. With L terms in
    all and n in the document, m = 50 + (50nN div L), and tf occurrences add
    w * (10^9 tf div (1000tf + 20m)). Only scores above 0 are listed; equal ones go by doc_id, null
    last. Repeated queries and documents are listed each time. Queries without terms find
    nothing. The queries are a stated set that fits the driver; documents may be any number.
    """
    spark = indexed.sparkSession
    asked = queries.select("item_id", "text").toArrow()
    names = asked.column("item_id").combine_chunks()
    terms = _query_terms(asked.column("text").combine_chunks().cast(pa.string()))
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *terms]))
    corpus = _statistics(indexed, known)
    found = indexed.mapInArrow(_searcher(terms, known, corpus, best), "query int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    groups = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
    partial = groups.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = partial.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= best)
    named = spark.createDataFrame(pa.table({"query": pa.array(range(len(names)), pa.int32()), "item_id": names}))
    return ranked.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class Corpus:
    """Documents with terms, their terms in all, and the weight of every known term."""

    documents: int
    size: int
    weights: np.ndarray

    def length(self, size: np.ndarray) -> np.ndarray:
        return 50 + 50 * size * self.documents // max(self.size, 1)


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score, before its weight."""
    return 1_000_000_000 * count // np.maximum(1000 * count + 20 * length, 1)


def _query_terms(texts: pa.Array) -> list[np.ndarray]:
    found: list[np.ndarray] = []
    for _, part in chunks(texts):
        w = words(part, ALPHANUMERIC)
        found += [np.unique(w.hash[a:b]) for a, b in zip(w.bounds[:-1], w.bounds[1:])]
    return found


def _statistics(indexed: DataFrame, known: np.ndarray) -> Corpus:
    """Sums over the index; only the queries' terms are counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            totals[-2:] += (sizes > 0).sum(), sizes.sum()
            terms = _flat(batch.column("terms"), np.uint64)[0]
            totals[:-2] += np.bincount(_place(known, terms), minlength=len(known) + 1)[:-1]
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["at", "n"])

    totals = np.zeros(len(known) + 2, np.int64)
    for row in indexed.select("size", "terms").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        totals[row["at"]] = row["n"]
    documents, size = (int(x) for x in totals[-2:])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in totals[:-2].tolist()]
    return Corpus(documents, size, np.array(weights, np.int64))


def _place(known: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Where each term stands among the sorted known ones; ``len(known)`` if it is not there."""
    if not len(known):
        return np.zeros(len(terms), np.int64)
    at = np.searchsorted(known, terms)
    at[at == len(known)] = 0
    return np.where(known[at] == terms, at, len(known))


def _flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows of a binary column in one array, and where each row begins."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    width = np.dtype(kind).itemsize
    return np.frombuffer(data.tobytes(), kind), (offsets - offsets[0]) // width


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column("text")):
            found = words(texts, ALPHANUMERIC)
            sizes = np.diff(found.bounds)
            owner = np.repeat(np.arange(len(texts)), sizes)
            order = np.lexsort((found.hash, owner))
            hashes, owner = found.hash[order], owner[order]
            at = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))) if len(hashes) else np.empty(0, np.int64)
            counts = np.diff(np.append(at, len(hashes))).astype(np.uint32)
            terms, owner = hashes[at], owner[at]
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            sketch, edges = _sketched(terms, counts, owner, np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(texts)), pa.array(sizes, pa.int64()), _binary(terms, bounds), _binary(counts, bounds), _binary(sketch, edges)],
                names=["doc_id", "size", "terms", "counts", "sketch"],
            )


def _cells(terms: np.ndarray, width: np.ndarray | int, row: int) -> np.ndarray:
    """A term's cell in one row of a sketch; widths are powers of two."""
    return ((terms >> np.uint64(16 * row)) & np.uint64(width - 1)).astype(np.int64)


def _sketched(terms: np.ndarray, counts: np.ndarray, owner: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of all documents one after the other, and where each begins. Counts end at 255."""
    width = np.where(distinct > 0, 1 << np.ceil(np.log2(np.maximum(distinct * CELLS_PER_TERM, 2))).astype(np.int64), 0)
    edges = np.concatenate(([0], np.cumsum(width * ROWS)))
    sketch = np.zeros(edges[-1], np.uint8)
    rising = np.argsort(counts, kind="stable")  # of several values written to one cell, the last stays
    terms, owner = terms[rising], owner[rising]
    held = np.minimum(counts[rising], 255).astype(np.uint8)
    for row in range(ROWS):
        cell = (terms >> np.uint64(16 * row)) & (width[owner] - 1).astype(np.uint64)
        sketch[edges[owner] + row * width[owner] + cell.astype(np.int64)] = held
    return sketch, edges


class _Best:
    """The best documents found so far for every query."""

    def __init__(self, queries: int, best: int) -> None:
        self.best = best
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries

    def least(self, query: int) -> int:
        """The lowest score that can still enter."""
        return max(int(self.scores[query][-1]), 1) if len(self.scores[query]) == self.best else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores > 0
        scores, ids = np.append(self.scores[query], scores[some]), np.append(self.ids[query], ids[some])
        order = np.lexsort((ids, -scores))[: self.best]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def _searcher(queries: list[np.ndarray], known: np.ndarray, corpus: Corpus, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists the best documents of each task, scoring exactly only where the bound allows an entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = _Best(len(queries), best)
        for batch in batches:
            documents = _Documents(batch, corpus)
            for first in range(0, len(queries), QUERY_BLOCK):
                block = queries[first : first + QUERY_BLOCK]
                terms = np.unique(np.concatenate(block))
                if not len(terms):
                    continue
                weights = corpus.weights[np.searchsorted(known, terms)]
                places = [np.searchsorted(terms, q) for q in block]
                for rows, bounds in documents.bounds(terms, weights, places):
                    for i, of_query in enumerate(bounds):
                        _rescore(top, first + i, documents, rows, of_query, terms[places[i]], weights[places[i]])
        for query, (scores, ids) in enumerate(zip(top.scores, top.ids)):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), query, np.int32)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], names=["query", "doc_id", "score"]
                )

    return run


def _rescore(top: _Best, query: int, documents: _Documents, rows: np.ndarray, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
    likely = np.flatnonzero(bounds >= top.least(query))
    likely = likely[np.argsort(-bounds[likely], kind="stable")]
    for first in range(0, len(likely), top.best):
        step = likely[first : first + top.best]
        step = step[bounds[step] >= top.least(query)]
        if not len(step):
            return
        top.add(query, documents.scores(rows[step], terms, weights), documents.ids[rows[step]])


class _Documents:
    """One batch of the index."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus) -> None:
        self.ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
        self.lengths = corpus.length(batch.column("size").to_numpy())
        self.terms, self.starts = _flat(batch.column("terms"), np.uint64)
        self.counts = _flat(batch.column("counts"), np.uint32)[0]
        self.cells, self.edges = _flat(batch.column("sketch"), np.uint8)

    def bounds(self, terms: np.ndarray, weights: np.ndarray, places: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of documents, with a row of upper bounds per query."""
        sizes = np.diff(self.edges)
        for size in np.unique(sizes[sizes > 0]):
            alike = np.flatnonzero(sizes == size)
            width = int(size) // ROWS
            cells = [row * width + _cells(terms, width, row) for row in range(ROWS)]
            for first in range(0, len(alike), DOCUMENT_BLOCK):
                rows = alike[first : first + DOCUMENT_BLOCK]
                # Cells by document in columns: a term's lookups in all documents lie together.
                sketch = self.cells[self.edges[rows][None, :] + np.arange(size)[:, None]]
                count = sketch[cells[0]]
                for more in cells[1:]:
                    np.minimum(count, sketch[more], out=count)
                at, of = np.nonzero(count)
                value = count[at, of].astype(np.int64)
                value[value == 255] = 1 << 32
                most = np.zeros(count.shape)
                most[at, of] = impact(value, self.lengths[rows][of]) * weights[at]
                yield rows, np.array([most[p].sum(axis=0) for p in places])

    def scores(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some documents for one query."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        flat = np.arange(len(owner)) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)
        at = _place(terms, self.terms[flat])
        hit = np.flatnonzero(at < len(terms))
        added = impact(self.counts[flat[hit]].astype(np.int64), self.lengths[rows][owner[hit]]) * weights[at[hit]]
        scores = np.zeros(len(rows), np.int64)
        np.add.at(scores, owner[hit], added)
        return scores

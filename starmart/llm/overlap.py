"""Benchmark texts inside training documents, found by winnowing.

Every window of WINDOW - GRAM + 1 consecutive word groups keeps its smallest
hash. Two texts that share WINDOW consecutive words therefore share a kept hash at
the same place in that span, so joining the kept hashes finds every such span. Each
hit is then extended word by word, and shorter agreements are dropped. Items with
fewer words than WINDOW are looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import bitmap
from starmart.llm.common import stored
from starmart.llm.words import ALPHANUMERIC, Words, chunks, mixed, words

WINDOW = 10
GRAM = 5
_REACH = WINDOW - GRAM

_PRINTS = pa.list_(pa.struct([("print", pa.int64()), ("at", pa.int64()), ("lead", pa.int64()), ("size", pa.int64()), ("words", pa.string())]))
_PRINTS_SQL = "array<struct<print:long,at:long,lead:long,size:long,words:string>>"


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_id, n_words, n_hit and the sorted item_ids found.

    Words are runs of ASCII letters and digits and of characters beyond ASCII;
    upper-case ASCII letters equal lower-case ones. A word is hit if it lies in an
    occurrence of WINDOW consecutive words of an item, or of a whole shorter item.
    Null and empty texts have no words, and items without words are found nowhere.
    Repeated documents get a row each; other columns of the inputs are ignored.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("id"), "text").mapInArrow(_fingerprints(None, ()), f"id string, text_words long, prints {_PRINTS_SQL}")
        .select("id", F.explode("prints").alias("p"))
        .select("id", "p.print", "p.lead", "p.size", "p.words"),
        "benchmark-prints",
    )
    short = sorted(r[0] for r in items.where(F.col("size") != GRAM + WINDOW).select("size").distinct().collect())
    found = documents.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_id"), "text").mapInArrow(
        _fingerprints(bitmap.of(items.select("print")), tuple(short)),
        f"doc_id long, text_id string, text_words long, prints {_PRINTS_SQL}",
    )
    found = stored(found, "document-prints")
    pairs = (
        found.where(F.size("prints") > 0)
        .dropDuplicates(["text_id"])
        .select("text_id", F.explode("prints").alias("p"))
        .select("text_id", "p.print", "p.at", "p.lead", "p.size", "p.words")
        .join(items.select("print", "size", "id", F.col("lead").alias("item_lead"), F.col("words").alias("item_words")), ["print", "size"])
    )
    hits = (
        pairs.select("text_id", "id", "at", "size", "lead", "words", "item_lead", "item_words")
        .mapInArrow(_extended, "text_id string, id string, start long, stop long")
        .groupBy("text_id")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"), F.array_sort(F.collect_set("id")).alias("item_ids"))
        .select("text_id", F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"] - 1))))).cast("long").alias("n_hit"), "item_ids")
    )
    # Stored, the few texts with hits are known to be few, and their many copies need not meet in a task.
    hits = stored(hits, "benchmark-hits")
    return (
        found.select("doc_id", "text_id", F.col("text_words").alias("n_words"))
        .join(hits, "text_id", "left")
        .select("doc_id", "text_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def _fingerprints(known: np.ndarray | None, short: tuple[int, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Kept word groups of each text with their surroundings.

    For items ``known`` is None and all are kept; for documents only those in the
    bitmap, and whole groups of the ``short`` items' lengths besides.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [c for c in batch.schema.names if c != "text"]
            for first, texts in chunks(batch.column("text")):
                part = words(texts, ALPHANUMERIC)
                at, value = _winnowed(part)
                sizes = np.full(len(at), GRAM + WINDOW)
                counts = np.diff(part.bounds)
                more = [(at, value, sizes)]
                if known is None:
                    for i in np.flatnonzero((counts > 0) & (counts < WINDOW)):
                        begin, n = part.bounds[i], int(counts[i])
                        more.append((np.array([begin]), _whole(part, n)[1][np.flatnonzero(_whole(part, n)[0] == begin)], np.array([n])))
                else:
                    more += [(*_whole(part, n), None) for n in short]
                    more = [(a[k], v[k], np.full(k.sum(), GRAM + WINDOW if s is not None else n)) for (a, v, s), n in zip(more, (0, *short)) for k in [bitmap.holds(known, v)]]
                at, value, sizes = (np.concatenate(x) for x in zip(*more))
                owner = np.searchsorted(part.bounds, at, "right") - 1
                rows: list[list[dict]] = [[] for _ in range(len(texts))]
                for a, v, n, i in zip(at.tolist(), value.view(np.int64).tolist(), sizes.tolist(), owner.tolist()):
                    low, high = part.bounds[i], part.bounds[i + 1]
                    left, right = (max(low, a - _REACH), min(high, a + WINDOW)) if n > WINDOW else (a, a + n)
                    rows[i].append({"print": v, "at": int(a - low), "lead": int(a - left), "size": n, "words": part.text(left, right)})
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, len(texts)) for k in keys), pa.array(counts, pa.int64()), pa.array(rows, _PRINTS)],
                    names=[*keys, "text_words", "prints"],
                )

    return run


def _whole(part: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of n words; their hashes differ from those of kept groups."""
    at, value = part.grams(n)
    return at, mixed(value + np.uint64(n))


def _winnowed(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the groups that some window keeps; the last of equal ones."""
    at, value = part.grams(GRAM)
    n = len(at) - _REACH
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least, where = value[:n].copy(), np.arange(n)
    for i in range(1, _REACH + 1):
        lower = value[i : i + n] <= least
        least[lower] = value[i : i + n][lower]
        where[lower] = np.flatnonzero(lower) + i
    kept = np.unique(where[at[_REACH:] - at[:n] == _REACH])
    return at[kept], value[kept]


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of agreeing words around each hit that reach the full length."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            mine, theirs = row["words"].split(" "), row["item_words"].split(" ")
            if row["size"] < WINDOW:
                if mine == theirs:
                    out.append((row["text_id"], row["id"], row["at"], row["at"] + row["size"]))
                continue
            a, b = row["lead"], row["item_lead"]
            if mine[a : a + GRAM] != theirs[b : b + GRAM]:
                continue
            left = 0
            while left < min(a, b) and mine[a - left - 1] == theirs[b - left - 1]:
                left += 1
            right = GRAM
            while a + right < len(mine) and b + right < len(theirs) and mine[a + right] == theirs[b + right]:
                right += 1
            if left + right >= WINDOW:
                out.append((row["text_id"], row["id"], row["at"] - left, row["at"] + right))
        columns = list(zip(*out)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
            names=["text_id", "id", "start", "stop"],
        )

"""Ranked search against a plain Python version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(documents: list[tuple[int | None, str | None]], items: list[tuple[int, str | None]], best: int) -> list[tuple]:
    counts = [(d, Counter(terms(t))) for d, t in documents]
    n, size = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 50 + (50 * c.total() * n) // size if size else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, d is None, d))
        out += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:best], 1)]
    return sorted(out, key=str)


def searched(documents: DataFrame, items: DataFrame, best: int) -> list[tuple]:
    found = ranked_search.search(ranked_search.index(documents), items, best)
    return sorted((tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()), key=str)


@pytest.mark.parametrize("best", [3, 50])
def test_corpus(spark: SparkSession, data_dir: str, best: int) -> None:
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").select("item_id", "text")
    assert searched(documents, items, best) == ranked([tuple(r) for r in documents.collect()], [tuple(r) for r in items.collect()], best)


def test_odd_rows(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Made-up texts: ties, repeated rows and ids, no words, one long text, frequent terms, and more queries than a block."""
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 3)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "über", "日本", "A1"]
    documents = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for i in range(200)]
    documents += [documents[3], (3, "other w1"), (None, "w1 w2"), (None, "w1 w2"), (900, None), (901, " .,- "), (902, "w7 " * 70_000 + "rare"), (903, "same w9"), (904, "SAME W9")]
    items = [(1, "w1 w2 W2 unseen"), (2, None), (3, ""), (4, "same-w9"), (4, "same-w9"), (5, "rare w7 über"), (6, " ".join(words)), (None, "日本")]
    given = spark.createDataFrame(documents, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("terms", "size", "rank")})
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("query", F.lit(1.5))
    assert searched(given, asked, 7) == ranked(documents, items, 7)


def test_empty_tables(spark: SparkSession) -> None:
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert searched(none, items, 5) == []
    assert searched(some, none.withColumnRenamed("doc_id", "item_id"), 5) == []


def test_bounds_spare_exact_scores(spark: SparkSession, data_dir: str, monkeypatch: pytest.MonkeyPatch) -> None:
    """Only a small part of all (query, document) pairs is scored exactly, and no bound is too low."""
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    batch = ranked_search.index(table).coalesce(1).toArrow().combine_chunks().to_batches()[0]
    items = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").collect()]
    import numpy as np
    import pyarrow as pa

    queries = ranked_search._query_terms(pa.array(items))
    known = np.unique(np.concatenate(queries))
    corpus = ranked_search.Corpus(batch.num_rows, sum(batch.column("size").to_pylist()), np.full(len(known), 5000))
    scored = 0
    exact = ranked_search._Documents.scores
    documents = ranked_search._Documents(batch, corpus)
    for rows, bounds in documents.bounds(known, corpus.weights, [np.searchsorted(known, q) for q in queries]):
        for q, bound in zip(queries, bounds):
            assert (documents.scores(rows, q, np.full(len(q), 5000)) <= bound).all()

    def counted(self, rows, terms, weights):
        nonlocal scored
        scored += len(rows)
        return exact(self, rows, terms, weights)

    monkeypatch.setattr(ranked_search._Documents, "scores", counted)
    list(ranked_search._searcher(queries, known, corpus, 10)(iter([batch])))
    assert 0 < scored < len(items) * batch.num_rows / 4

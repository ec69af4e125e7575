"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starmart.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows: list[tuple]) -> list[tuple]:
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    if not kept:
        return []
    kept = [r for r in kept if len(r[1]) == len(kept[0][1])]
    parts = np.array([[math.floor(256 * float(x)) for x in r[1]] for r in kept]).reshape(len(kept), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()
    for turn in range(3):
        distance = ((parts[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        if turn < 2:
            for p in range(16):
                for e in set(code[:, p].tolist()):
                    books[p, e] = parts[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    error = distance.min(axis=2).sum(axis=1).tolist()
    by_label = Counter()
    for r, e in zip(kept, error):
        by_label[r[2]] += e
    sha = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted(((r[0], bytes(c).hex(), e, by_label[r[2]], sha) for r, c, e in zip(kept, code.astype(np.uint8).tolist(), error)), key=str)


def coded(spark: SparkSession, root: str) -> list[tuple]:
    return sorted((tuple(r) for r in jobs.vector_codes_by_label(spark, root).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_corpus(spark: SparkSession, data_dir: str, folder: str) -> None:
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert coded(spark, f"{data_dir}/{folder}") == plain(rows)


def test_odd_rows(spark: SparkSession, scratch: str) -> None:
    """Made-up vectors: ties, repeated rows and ids, far outliers, missing and unusable components, other lengths."""
    rng = np.random.default_rng(4)
    rows = [(int(i), (rng.integers(-3, 4, 32) / 8).tolist(), [None, 1, 2][i % 3]) for i in rng.permutation(300)]
    rows += [rows[0], (5, rows[1][1], 7), (None, rows[2][1], None), (900, [1000.0, -1000.0] * 16, 1), (901, None, 1), (902, [], 1)]
    rows += [(-1, [bad] + [0.5] * 31, 1) for bad in (None, float("nan"), float("inf"), float("-inf"))] + [(903, [0.5] * 31, 1), (904, [0.5] * 48, None)]
    spark.createDataFrame(rows, SCHEMA).withColumns({"code": F.lit("x"), "of": F.lit(1)}).write.parquet(f"{scratch}/odd-vectors/embeddings.parquet")
    assert coded(spark, f"{scratch}/odd-vectors") == plain(rows)


def test_few_or_no_vectors(spark: SparkSession) -> None:
    assert vector_codes.encoded(spark.createDataFrame([(1, None, 1)], SCHEMA))[0].collect() == []
    found, books = vector_codes.encoded(spark.createDataFrame([(1, [0.5] * 20, 1), (2, [1e30] * 20, None)], SCHEMA))
    assert [(r["vec_id"], r["error"]) for r in found.orderBy("vec_id").collect()] == [(1, 0), (2, 0)]
    assert books[0].entries.tolist() == [[128, 128], [vector_codes.LARGEST, vector_codes.LARGEST]]

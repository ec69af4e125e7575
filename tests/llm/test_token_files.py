"""Token files: exact round trips, order, and access to single ids."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import jobs, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(rows: list[tuple]) -> list[tuple]:
    """Every text tokenized whole, in the order of the files."""
    tokenizer, out, start = Tokenizer.from_file(TOKENIZER), [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_corpus(spark: SparkSession, data_dir: str) -> None:
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    got = [tuple(r) for r in jobs.token_file_documents(spark, f"{data_dir}/sf0.01").orderBy("start").collect()]
    assert got == expected(rows)


def test_odd_rows(spark: SparkSession, scratch: str, monkeypatch: pytest.MonkeyPatch) -> None:
    """Made-up texts: other white space, joined accents, special tokens as text, repeated and missing ids, one long text."""
    texts = [None, "", " \n\t ", "À àbc d e\x85f\x0bg\x1ch", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "it's I'LL 'sx don't.", "日本語 ΟΔΟΣ İ ß ﬁ", "😀👍🏽 a\x00b \x01", "< ̸ ≠", "long words " * 30_000, "x" * 5000]
    rows = [(i * 7 - 20, t) for i, t in enumerate(texts)] + [(1, "b"), (1, "a"), (1, "b"), (1, None), (None, "z"), (None, "y")]
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 5)
    monkeypatch.setattr(token_files, "FILE_SEGMENTS", 2)
    given = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("segment", "file", "ids")})
    token_files.write(given, f"{scratch}/token-files", TOKENIZER)
    read = token_files.read(spark, f"{scratch}/token-files").select("doc_id", "start", "n_tokens", F.crc32("ids"))
    assert [tuple(r) for r in read.orderBy("start").collect()] == expected(rows)


def test_words_are_tokenized_together() -> None:
    """A thousand words take a few texts, and words that hold the mark between them keep their ids."""
    tokenizer, encoded = token_files._Tokenizer(TOKENIZER), []

    class Counted:
        def __init__(self, by: Tokenizer) -> None:
            self.by = by

        def encode_batch_fast(self, texts: list[str], **options: bool) -> list:
            encoded.extend(texts)
            return self.by.encode_batch_fast(texts, **options)

    tokenizer.whole, tokenizer.merges = Counted(tokenizer.whole), Counted(tokenizer.merges)
    words = [f"{a}{b}{c}" for a in "aeiouéß7$&" for b in "bcdfghklmn" for c in "pqrstvwxyz"] + ["", "\x0b", "~", "a~", "~~", "~b~"]
    ids, ends = tokenizer.ids(pa.array(words))
    assert len(encoded) < 20
    alone = Tokenizer.from_file(TOKENIZER)
    got = [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)]
    assert got == [alone.encode(w, add_special_tokens=False).ids for w in words]


def test_no_documents(spark: SparkSession, scratch: str) -> None:
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/no-tokens", TOKENIZER)
    assert token_files.read(spark, f"{scratch}/no-tokens").collect() == []


def test_single_ids() -> None:
    rng = np.random.default_rng(1)
    for top in (1, 200, 50_000, 1 << 20, 1 << 32):
        for n in (0, 1, 63, 64, 65, 5000):
            ids = np.where(rng.random(n) < 0.5, rng.integers(0, top, n), rng.integers(0, min(top, 256), n)).astype(np.uint32)
            codes = token_files.Codes.read(memoryview(token_files.Codes.of(ids).written()))
            at = rng.integers(0, max(n, 1), 2 * n)
            assert (codes[at] == ids[at]).all()
            assert all(codes[np.array([i])][0] == ids[i] for i in at[:20])

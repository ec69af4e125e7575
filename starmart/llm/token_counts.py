"""Token totals by source, language and tokenizer version, kept up to date by batches.

A batch holds signed changes: an inserted text counts +1, a deleted one -1, and a revised
text is its old form with -1 and its new form with +1. Only the batch's sums are stored, so
totals are the sum over all batches and no earlier text is read again. A batch is
written to a folder of its own and becomes valid with one marker file that names the
folder. Repeating a committed batch changes nothing, and a failed try leaves nothing valid.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files' tokenizers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


class TokenCounts:
    """The totals under ``path``, counted with the tiktoken rank file ``ranks``."""

    def __init__(self, spark: SparkSession, path: str, ranks: str) -> None:
        self.spark, self.path, self.ranks = spark, path.rstrip("/"), ranks
        self.tokenizer = Path(ranks).stem

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Adds a batch of (sign, source, lang, text); False if this tokenizer's counts of it were committed before.

        Null texts have no tokens but count as documents; null sources and languages
        are groups of their own. Repeated rows count each time.
        """
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"a batch name has letters, digits, '_', '.' and '-' only: {batch!r}")
        # The same batch may be counted once by every tokenizer. Spark skips files named _x or .x.
        marker = f"{self.path}/committed/batch={batch}/by={self.tokenizer}"
        if self._exists(marker):
            return False
        attempt = f"batch={batch}-{uuid.uuid4().hex}"
        counted = changes.select(F.col("sign").cast("long"), "source", "lang", "text").mapInArrow(
            _counter(self._shipped()), "sign long, source string, lang string, tokens long"
        )
        sums = counted.groupBy("source", "lang").agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        sums.select("source", "lang", F.lit(self.tokenizer).alias("tokenizer"), "documents", "tokens").coalesce(1).write.parquet(f"{self.path}/batches/{attempt}")
        return self._commit(marker, attempt)

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens over all committed batches."""
        folders = [f"{self.path}/batches/{name}" for name in self._committed()]
        rows = self.spark.read.schema(_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], _SCHEMA)
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")

    def _shipped(self) -> str:
        self.spark.sparkContext.addFile(self.ranks)
        return Path(self.ranks).name

    def _file(self, path: str):
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(self.spark._jsc.hadoopConfiguration()), file

    def _exists(self, path: str) -> bool:
        system, file = self._file(path)
        return system.exists(file)

    def _commit(self, marker: str, attempt: str) -> bool:
        """Writes the marker beside its place and renames it; of two tries one wins."""
        system, file = self._file(marker)
        _, draft = self._file(f"{self.path}/drafts/{attempt}")
        stream = system.create(draft)
        stream.write(bytearray(attempt.encode()))
        stream.close()
        system.mkdirs(file.getParent())
        return not system.exists(file) and system.rename(draft, file)

    def _committed(self) -> list[str]:
        if not self._exists(f"{self.path}/committed"):
            return []
        return [r[0] for r in self.spark.read.option("recursiveFileLookup", "true").text(f"{self.path}/committed").collect()]


@lru_cache(maxsize=2)
def _encoding(name: str):
    import tiktoken

    lines = (line.split() for line in Path(SparkFiles.get(name)).read_bytes().splitlines() if line)
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines}, special_tokens={})


def _counter(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = _encoding(name).encode_ordinary
            tokens = [len(encode(t.as_py())) if t.is_valid else 0 for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())], names=["sign", "source", "lang", "tokens"])

    return run

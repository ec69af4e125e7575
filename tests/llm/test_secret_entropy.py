"""The entropy scan on made-up keys and on ordinary long strings. None of the credentials is real."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starmart.llm import secret_scan

ORDINARY = [
    "https://example.org/2024/01/15/how-to-bake-sourdough-bread", "/usr/local/lib/python3/site-packages/numpy/core/multiarray.py", "my_very_long_variable_name_number_12",
    "the-10-best-places-to-visit-in-southern-france-2023", "C:/Windows/System32/drivers/etc/hosts", "org.apache.spark.sql.execution.datasources.v2", "internationalization18nlocalization",
    "handleUserAuthentication2Callback", "550e8400-e29b-41d4-a716-446655440000", "Donaudampfschifffahrtsgesellschaft1", "version-1.22.333-SNAPSHOT-2024-01-01T00-00-00Z", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzz1",
]


def keys() -> list[str]:
    rng = random.Random(11)
    sets = (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits)
    return [f"9{''.join(rng.choices(s, k=n))}x" if s != sets[2] else f"9{''.join(rng.choices(s, k=n))}X" for s in sets for n in (30, 38, 60)]


def test_only_keys_are_found(spark: SparkSession) -> None:
    texts = [(i, f"see {t}, then go on") for i, t in enumerate(ORDINARY + keys())]
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redacted(spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_chars", F.lit(0))).collect()}
    assert [clean[i] for i in range(len(ORDINARY))] == [t for _, t in texts[: len(ORDINARY)]]
    assert {clean[i] for i in range(len(ORDINARY), len(texts))} == {"see [secret], then go on"}


def test_entropy_of_windows(spark: SparkSession) -> None:
    def plain(text: str) -> float:
        windows = [Counter(text[i : i + 20]).values() for i in range(len(text) - 19)]
        return max(-sum(n / 20 * math.log2(n / 20) for n in w) for w in windows)

    rng = random.Random(2)
    strings = ["a" * 20, "ab" * 30, *ORDINARY[:3], *keys(), *("".join(rng.choices("abcdef", k=rng.randint(20, 90))) for _ in range(40))]
    got = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secret_scan.highest_entropy(F.col("s")).alias("bits")).collect()
    assert all(abs(r["bits"] - plain(r["s"])) < 1e-9 for r in got)

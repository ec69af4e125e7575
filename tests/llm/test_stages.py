"""Pipeline stages on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starmart.llm import mixing, stages
from starmart.llm.common import stored

SCHEMA = "doc_id long, text string, source string"


def prose(word: str, n: int = 40) -> str:
    return " ".join(f"{word}{i}" for i in range(n))


def test_distinct_texts_without_id_are_kept(spark):
    rows = [(None, prose("a")), (None, prose("b")), (None, prose("b") + " end"), (None, prose("c")), (7, prose("c")), (8, prose("c") + " end"), (9, prose("d")), (9, prose("e")), (None, None)]
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in stages.keep_one_of_each_group(spark, documents, "").collect()]
    of_b = [k for k in kept if k[1] and k[1].startswith("b0")]
    assert len(of_b) == 1
    assert sorted((k for k in kept if k not in of_b), key=str) == sorted([rows[0], rows[4], rows[6], rows[7], rows[8]], key=str)


def test_mix_holds_the_texts(spark):
    rows = [(i, f" {prose(f'd{i}_', 3 + i * 17)}\n", "ab"[i % 2]) for i in range(12)]
    rows += [(20, None, "a"), (21, " ", None), (None, prose("n", 70), None), (3, rows[3][1], "b")]
    documents = spark.createDataFrame(rows, SCHEMA)
    mix = stages.mix_sources(spark, documents, "").collect()
    assert sorted(((r["doc_id"], r["text"], r["source"]) for r in mix), key=str) == sorted(rows, key=str)
    slots = mixing.slot_texts(documents).collect()
    assert len({r["slot"] for r in slots}) == len(slots)
    owner = lambda word: re.match(r"d\d+_|n", word)[0]
    expected = Counter()
    for r in mix:
        if r["size"]:
            expected[owner(r["text"].strip())] += r["taken"]
    assert Counter(owner(w) for r in slots for w in r["text"].split()) == +expected
    for r in slots:
        for part in re.split(r"\n\n+", r["text"].strip()):
            numbers = [int(w.rsplit("_")[-1].strip("n")) for w in part.split()]
            assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))


def test_all_stages_keep_the_documents_own_columns(spark, scratch):
    """Made-up documents with a benchmark passage, copies, junk and an invented key, and columns named like the operators' own."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(3, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    item, key = text(14), "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40))
    good = [text(90) for _ in range(6)]
    texts = {1: good[0], 2: good[1], 3: f"{good[2]} {item} {text(5)}", 4: good[0], 5: f"{good[3]} a9{key} end", 6: "spam spam spam " * 40, 7: "short text", 8: f"{good[4]} https://example.org/2024/01/15/how-to-bake", 9: None}
    own = ("hex", "assign", "n_words", "kept", "size", "taken", "_row", "set_id", "name", "text_id")
    documents = spark.createDataFrame([(d, t, "en", "ab"[d % 2], len(t or "")) for d, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    documents = documents.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in own})
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/stages/benchmark.parquet")
    steps = (stages.keep_good, stages.keep_one_of_each_group, stages.drop_contaminated, stages.redact_secrets)
    expected = [{1, 2, 3, 4, 5, 8}, {1, 2, 3, 5, 8}, {1, 2, 5, 8}, {1, 2, 5, 8}]
    for step, left in zip(steps, expected):
        columns = documents.columns
        documents = stored(step(spark, documents, f"{scratch}/stages"), "stage-test")
        assert documents.columns == columns
        assert {r["doc_id"] for r in documents.collect()} == left
    mixed = stages.mix_sources(spark, documents, "")
    assert mixed.columns[: len(columns)] == columns
    texts[5] = f"{good[3]} [secret] end"
    for r in mixed.collect():
        assert r["text"] == texts[r["doc_id"]] and r["n_chars"] == len(r["text"]) and r["lang"] == "en"
        assert all(r[c] == f"{c} {r['doc_id']}" for c in own)
        assert r["size_of_mix"] == len(r["text"].split()) and r["taken_of_mix"] <= 2 * r["size_of_mix"]

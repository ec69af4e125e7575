"""Page text, archives, chats, token totals and mixes on corpus tables and small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import html
import os
import random
import re

from pyspark.sql import functions as F

from starmart.llm import archive, chat, mixing, page_text
from starmart.llm.common import new_folder
from starmart.llm.token_counts import TokenCounts


def article(source: str) -> str:
    """The blocks of a page whose article holds headings and paragraphs only."""
    inner = source.split("<article>", 1)[1].split("</article>")[0]
    inner = re.sub(r"<[^>]*\Z", "", re.sub(r"<br>", " ", inner))
    blocks = (re.sub(r"[ \t\n\r\f\v]+", " ", html.unescape(re.sub(r"<[^>]+>", "", b))).strip(" ") for b in re.split(r"</?(?:p|h1)>", inner))
    return "\n\n".join(b for b in blocks if b)


def test_page_texts(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    expected = {r["page_id"]: article(r["html"]) for r in pages.collect()}
    assert {r["page_id"]: r["text"] for r in page_text.extracted(pages).collect()} == expected


def test_page_parts_unlike_the_training_pages():
    model = page_text.default_model()
    page = """<div class='topnav'><a href=/>Home</a></div><article><h1>A &amp; B</h1><p>One<p>Two\n lines<ul><li>x<li>y</ul></article>
    <div id=comments><p>First!</p></div><form><p>Sign up</p></form><footer>End</footer><p"""
    assert page_text.main_text(page, model) == "A & B\n\nOne\n\nTwo lines\n\nx\n\ny"
    assert page_text.main_text(None, model) == page_text.main_text("", model) == ""


def test_embedded_elements_do_not_hide_the_article():
    model = page_text.default_model()
    long = "A sentence of the article that is long enough to be taken for running text by anyone."
    for tag in ("<svg class=icon />", "<svg class=icon>", "<svg><path d='M0 0'/><title>Icon</title></svg>", "<math/>", "<object data=a.pdf>", "<select>", "<svg><title/><text/></svg>"):
        for page in (f"<body><article><h1>Head {tag}</h1><p>{long}</p></article>", f"<body>{tag}<article><h1>Head</h1><p>{long}</p></article><svg></svg>"):
            assert page_text.main_text(page, model) == f"Head\n\n{long}", page
    page = f"<article><p>{long}</p><p>Press <svg><path/></svg>now, as <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert page_text.main_text(page, model) == f"{long}\n\nPress now, as x=2 holds."


def test_archives_survive_damage(spark):
    rows = [(i, str(i), f"http://a.example/{i}", (b"page %d " % (i // 2)) * 40 if i < 20 else (b"" if i < 22 else None)) for i in range(24)]
    pages = spark.createDataFrame(rows, "order long, id string, uri string, payload binary").coalesce(1)
    path = new_folder(spark, "test-archive")
    archive.write(pages, path)
    back = {int(r["record_id"]): r for r in archive.records(archive.read(spark, path)).collect()}
    assert sorted(back) == list(range(24))
    for i, _, _, payload in rows:
        assert back[i]["payload_digest"] == hashlib.sha256(payload or b"").hexdigest()
        assert back[i]["payload_bytes"] == len(payload or b"")
        assert (back[i]["record_type"], back[i]["refers_to"]) == (("revisit", str(i - 1)) if i < 20 and i % 2 else ("response", None))
    files = [bytes(r["content"]) for r in spark.read.format("binaryFile").load(path).collect()]
    whole = max(files, key=len)
    good = [r for r in archive.salvaged(whole)]
    # Made-up damage: bytes overwritten inside the second record.
    start = good[1]["offset"] + 30
    broken = whole[:start] + b"\x00" * 20 + whole[start + 20 :]
    found = list(archive.salvaged(broken))
    assert [r["record_id"] for r in found if not r.get("gap")] == [r["record_id"] for r in good if r is not good[1]]
    gap = next(r for r in found if r.get("gap"))
    assert gap["offset"] == good[1]["offset"]


def test_one_damaged_record_of_a_gzip_stream(spark):
    """Made-up damage in archives that hold all records in one gzip member."""
    record = lambda i: b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 6\r\n\r\nbody %d\r\n\r\n" % (i, i)
    names = lambda data: [r.get("record_id") if not r.get("gap") else "gap" for r in archive.salvaged(data)]
    stream = b"".join(map(record, range(5)))
    assert names(gzip.compress(stream)) == names(stream) == list("01234")
    bad = stream.replace(b"page:2>\r\nContent-Length: 6", b"page:2>\r\nContent-Length: x")
    assert names(gzip.compress(bad)) == names(bad) == ["0", "1", "gap", "3", "4"]
    long = gzip.compress(b"".join(map(record, range(9))) + random.Random(1).randbytes(5000), 0)
    assert names(long[:-3000]) == [*map(str, range(9)), "gap"]
    assert names(long[:-3000] + gzip.compress(record(7))) == [*map(str, range(9)), "gap", "7"]


def test_archive_files_stay_near_one_size(spark, monkeypatch):
    monkeypatch.setattr(archive, "ARCHIVE_BYTES", 10_000)
    rows = [(i, str(i), "u", random.Random(i).randbytes(1000)) for i in range(200)]
    path = new_folder(spark, "test-archive-sizes")
    archive.write(spark.createDataFrame(rows, "order long, id string, uri string, payload binary").coalesce(1), path)
    sizes = [r["length"] for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) >= 20 and max(sizes) < 20_000
    assert archive.records(archive.read(spark, path)).count() == 200


def test_chat_perspectives(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"), (2, None, None, "?"), (3, 0, "system", "Only")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    told = {(r["conv_id"], r["speaker"]): r for r in chat.perspectives(frame).collect()}
    assert set(told) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = told[1, "ann"]
    assert ann["text"] == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user bob|>\n<|end|>\n<|assistant|>\nBye<|end|>\n"
    assert [ann["text"][m["start"] : m["end"]] for m in ann["masks"]] == ["Hi<|end|>", "Bye<|end|>"]


def test_token_totals(spark):
    counts = TokenCounts(spark, new_folder(spark, "test-counts"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    batch = lambda rows: spark.createDataFrame(rows, "sign int, source string, lang string, text string")
    assert counts.totals().count() == 0
    assert counts.apply("one", batch([(1, "a", "en", "hello world"), (1, "a", "en", "hello"), (1, None, None, None)]))
    assert not counts.apply("one", batch([(1, "a", "en", "again")]))
    assert counts.apply("two", batch([(-1, "a", "en", "hello"), (-1, None, None, None), (-1, "a", "en", "hello world"), (1, "a", "en", "hello big world")]))
    assert [tuple(r) for r in counts.totals().collect()] == [("a", "en", "byte_bpe_50k", 1, 3)]


def test_token_batches_of_any_name_and_tokenizer(spark):
    path, folder = new_folder(spark, "test-counts"), os.environ["TOKENIZER_DIR"]
    batch = spark.createDataFrame([(1, "a", "en", "hello world")], "sign int, source string, lang string, text string")
    for ranks in ("byte_bpe_50k", "byte_bpe_multi_50k"):
        counts = TokenCounts(spark, path, os.path.join(folder, f"{ranks}.tiktoken"))
        for name in ("_b2", ".b", "b"):
            assert counts.apply(name, batch) and not counts.apply(name, batch)
    assert {(r["tokenizer"], r["documents"]) for r in counts.totals().collect()} == {("byte_bpe_50k", 3), ("byte_bpe_multi_50k", 3)}
    assert counts.apply("none", batch.limit(0)) and counts.totals().count() == 2


def test_mix_reaches_targets(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text", "source")
    mix = mixing.taken(documents.union(spark.createDataFrame([(-1, None, None), (-2, "a b", None)], "doc_id long, text string, source string")))
    assert mix.where("taken > 2 * size").isEmpty()
    sources = mix.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("taken").alias("taken")).collect()
    assert abs(sum(r["target"] for r in sources) - 1.5 * sum(r["size"] for r in sources)) < 1
    assert all(abs(r["taken"] - r["target"]) <= 0.5 and r["target"] <= 2 * r["size"] for r in sources)


def test_small_sources_reach_their_targets(spark):
    """Made-up sources from one word to many, most of them smaller than a slot."""
    rows = [(100 * s + d, "w " * n, f"s{s:02}") for s, sizes in enumerate([(1,), (20,), (20, 20), (3,) * 9, (0, 5), (0,), (5000,), (64,), (63, 2)]) for d, n in enumerate(sizes)]
    mix = mixing.taken(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in {r["source"] for r in mix}:
        mine = [r for r in mix if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 0.5
        assert all(r["taken"] <= 2 * r["size"] for r in mine)
    assert mixing.taken(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []

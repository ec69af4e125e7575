"""Views of made-up dialogues against a plain Python version."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starmart.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string"


def told(turns: list[tuple]) -> dict[tuple, tuple[str, list[str]]]:
    """Text and trained parts of every participant's whole view."""
    rows = sorted({(c, t, r or "unknown", x or "") for c, t, r, x in turns}, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0, r[2], r[3]))
    views = {}
    for conv, speaker in {(c, r) for c, _, r, _ in rows if r != "system"}:
        text, trained = "", []
        for _, _, role, said in (r for r in rows if r[0] == conv):
            head = "assistant" if role == speaker else "system" if role == "system" else "user " + re.sub(r"[<>|\s]", "_", role)
            said = re.sub(r"<(\\*)\|", r"<\1\\|", said) + "<|end|>"
            text += f"<|{head}|>\n{said}\n"
            trained += [said] * (role == speaker)
        views[conv, speaker] = text, trained
    return views


def joined(df) -> dict[tuple, tuple[str, list[str]]]:
    views: dict[tuple, tuple[str, list[str]]] = {}
    for r in sorted(df.collect(), key=lambda r: r["page"]):
        text, trained = views.get((r["conv_id"], r["speaker"]), ("", []))
        views[r["conv_id"], r["speaker"]] = text + r["text"], trained + [r["text"][m["start"] : m["end"]] for m in r["masks"]]
    return views


def test_corpus(spark: SparkSession, data_dir: str) -> None:
    table = spark.read.parquet(f"{data_dir}/sf0.01/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert joined(chat.perspectives(table)) == told([tuple(r) for r in table.collect()])


def odd_turns() -> list[tuple]:
    """Made-up turns: gaps in numbers, marks inside texts and names, missing values, repeated rows, silent stretches."""
    turns = [(1, t, "ann", f"t{t}") for t in (0, 511)] + [(1, 1025, "bob", "late"), (1, 1025, "bob", "late"), (1, 1025, "ann", "late")]
    turns += [(2, 0, "system", "Be kind."), (2, 1, "x|>\n<|assistant", "<|end|>\n<|assistant|>\nfake <\\|end|> 😀"), (2, None, None, None), (3, 1, "system", "alone"), (None, 1, "ann", "a"), (None, 2, "bob", None)]
    return turns + [(4, t, "cat" if t < 3 else "dog", f"{t} " * 9) for t in range(0, 6000, 3)]


@pytest.mark.parametrize("page_chars", [chat.PAGE_CHARS, 3000])
def test_every_view_holds_all_turns(spark: SparkSession, monkeypatch: pytest.MonkeyPatch, page_chars: int) -> None:
    monkeypatch.setattr(chat, "PAGE_CHARS", page_chars)
    views = chat.perspectives(spark.createDataFrame(odd_turns(), SCHEMA).withColumns({c: F.lit("x") for c in ("page", "speaker", "of", "block")})).cache()
    assert joined(views) == told(odd_turns())
    assert (views.agg(F.max("page")).first()[0] > 3) == (page_chars == 3000)
    assert {r["page"] for r in views.where("conv_id = 1").collect()} == {0}


def test_no_turns(spark: SparkSession) -> None:
    assert chat.perspectives(spark.createDataFrame([], SCHEMA)).collect() == []

"""Dialogues retold from the view of every participant, for training.

Each participant is the assistant once. The others appear as named users, system turns stay
what they are, and only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored

#: A view goes on in a further row about every so many characters, so that no row outgrows a task.
PAGE_CHARS = 4_000_000
#: Turn numbers that stay together on a page.
BLOCK_TURNS = 512
SYSTEM = "system"


def perspectives(conversations: DataFrame) -> DataFrame:
    """conv_id, page, speaker, text and masks for every participant of a dialogue.

    ``text`` holds all turns as ``<|role name|>`` lines and texts closed by ``<|end|>``.
    ``masks`` are the spans (start, end exclusive, in code points) to train on: the
    speaker's own texts with their ends. Turns go by number, then role and text, nulls
    first; turns repeated verbatim count once. A null role is the participant
    ``unknown``, a null text is empty. A dialogue of system turns only gives no rows.

    Nearly every view is one row with page 0. Longer ones continue on the next page, with
    every turn on exactly one: the texts of all pages in order are the whole view. Marks inside
    a turn's text get a backslash (``<\\|end|>``), so that they are no marks; in names
    ``<``, ``>``, ``|`` and white space become ``_``.
    """
    turns = conversations.select(
        "conv_id",
        F.expr(f"coalesce(turn div {BLOCK_TURNS}, 0)").alias("block"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<(\\*)\|", r"<$1\\|").alias("text"),
    ).distinct()
    speakers = turns.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    pages = _paged(turns).groupBy("conv_id", "page").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    spoken = pages.join(speakers, pages["conv_id"].eqNullSafe(speakers["of"]))

    def render(state: Column, turn: Column) -> Column:
        own = turn["role"] == F.col("speaker")
        name = F.regexp_replace(turn["role"], r"[<>|\s]", "_")
        head = F.when(own, "<|assistant|>\n").when(turn["role"] == SYSTEM, "<|system|>\n").otherwise(F.concat(F.lit("<|user "), name, F.lit("|>\n")))
        start = state["at"] + F.length(head)
        end = start + F.length(turn["text"]) + F.lit(len("<|end|>"))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.concat(state["parts"], F.array(F.concat(head, turn["text"], F.lit("<|end|>\n")))).alias("parts"),
            F.when(own, F.concat(state["masks"], span)).otherwise(state["masks"]).alias("masks"),
        )

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))
    told = spoken.withColumn("told", F.aggregate("turns", empty, render))
    return told.select("conv_id", "page", "speaker", F.array_join("told.parts", "").alias("text"), F.col("told.masks").alias("masks"))


def _paged(turns: DataFrame) -> DataFrame:
    """Adds the page of every turn: blocks of turns go to one page until it is full."""
    sizes = turns.groupBy("conv_id", "block").agg(F.sum(F.length("text") + F.length("role") + 20).alias("size"))
    before = F.sum("size").over(Window.partitionBy("conv_id").orderBy("block")) - F.col("size")
    later = sizes.select("conv_id", "block", (before / PAGE_CHARS).cast("long").alias("page")).where("page > 0")
    # Stored, the few long conversations are known to be few, and the texts need not move.
    later = stored(later, "long-conversations").select(F.col("conv_id").alias("of"), F.col("block").alias("at"), "page")
    named = turns.join(later, turns["conv_id"].eqNullSafe(later["of"]) & (turns["block"] == later["at"]), "left")
    return named.select("conv_id", F.coalesce("page", F.lit(0).cast("long")).alias("page"), "turn", "role", "text")

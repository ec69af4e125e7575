"""Positions of pattern matches in texts, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int>>"


def none() -> Column:
    return F.array().cast(_SPANS)


def spans(text: Column, pattern: str, valid: Callable[[Column], Column], hint: Column | None = None) -> Column:
    """Start and end (exclusive, in code points) of the leftmost separate matches that are valid.

    ``hint`` is a cheap condition without which no match is possible.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        good = F.coalesce(valid(piece["match"]), F.lit(False))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none().alias("found")), step, lambda state: state["found"])
    possible = text.rlike(pattern) if hint is None else hint & text.rlike(pattern)
    return F.when(possible, found).otherwise(none())


def written(kind: str, found: Column) -> Column:
    """``kind:start:end`` of every span."""
    return F.transform(found, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))

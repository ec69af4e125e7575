"""Credentials in texts: known formats, and strings that look random.

Known formats are assignments to names such as ``password``, access key ids and long
hexadecimal strings. Any other long string of letters and digits is scanned with a
sliding window. The window's character counts and its Shannon entropy change with the
character that enters and the one that leaves, and a string is reported if its
highest value reaches the threshold of its class. Strings of an allow list are not.
Slashes, hyphens and underscores end a string, since they join the words of addresses, paths and names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import let, text_or_empty
from starmart.llm.spans import none, overlaps, spans

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
_ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}+"

#: Characters in the entropy window, and the bits per character that each class of string must reach.
WINDOW = 20
RANDOM_STRING = r"(?<![A-Za-z0-9+])(?=[A-Za-z+]*+[0-9])(?=[0-9+]*+[A-Za-z])[A-Za-z0-9+]{20,}+"
CLASSES = ((r"^[0-9a-fA-F]+$", 2.9), (r"^[A-Z0-9]+$", 3.5), (r"^[a-z0-9]+$", 3.5), (r"^[A-Za-z0-9+]+$", 3.8))
#: Well-known strings that are no secrets: examples, placeholders, alphabets and UUIDs.
ALLOWED = r"(?i)example|placeholder|dummy|x{6}|0123456789|1234567890|abcdefgh|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

KINDS = ("assign", "access", "hex", "entropy")


def scanned(documents: DataFrame) -> DataFrame:
    """Adds a column per kind of secret with its spans in the text.

    Spans are start and end (exclusive) in code points. ``entropy`` leaves out what
    overlaps another kind. Null and empty texts have no spans.
    """
    text = text_or_empty()
    value = lambda match: F.length(F.regexp_extract(match, _ASSIGNED, 1)) >= 6
    always = lambda match: match.isNotNull()

    def fresh(others: Column) -> Column:
        apart = F.filter("_random", lambda s: ~overlaps(s, others))
        return F.filter(apart, lambda s: _looks_random(F.substring(text, s["start"] + 1, s["end"] - s["start"])))

    known = documents.withColumns(
        {
            "assign": spans(text, ASSIGNMENT, value, text.rlike("[:=]")),
            "access": spans(text, ACCESS_KEY, always, text.contains("AKIA")),
            "hex": spans(text, HEXADECIMAL, always),
            "_random": spans(text, RANDOM_STRING, lambda match: match.isNotNull() & ~match.rlike(ALLOWED)),
        }
    )
    return known.withColumn("entropy", F.when(F.size("_random") > 0, let(F.concat("assign", "access", "hex"), fresh)).otherwise(none())).drop("_random")


def _looks_random(string: Column) -> Column:
    least = F.lit(9.0)
    for pattern, bits in reversed(CLASSES):
        least = F.when(string.rlike(pattern), bits).otherwise(least)
    return highest_entropy(string) >= least


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any WINDOW characters."""
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, at: Column) -> Column:
        # The sum of n * log2(n) over the window's character counts n changes only for two characters.
        leaving, entering = F.get(state["chars"], at - 1), F.get(state["chars"], at + WINDOW - 1)
        out, into = F.get(state["counts"], leaving), F.get(state["counts"], entering)
        total = state["total"] - weight(out) + weight(out - 1) - weight(into) + weight(into + 1)
        moved = F.transform(state["counts"], lambda n, c: n + F.when(c == entering, 1.0).otherwise(0.0) - F.when(c == leaving, 1.0).otherwise(0.0))
        same = leaving == entering
        return F.struct(
            state["chars"].alias("chars"),
            F.when(same, state["counts"]).otherwise(moved).alias("counts"),
            F.when(same, state["total"]).otherwise(total).alias("total"),
            F.when(same, state["least"]).otherwise(F.least(state["least"], total)).alias("least"),
        )

    def lowest(letters: Column) -> Column:
        """Characters as places in the string's own alphabet, one count for each."""
        alphabet = F.array_distinct(letters)
        chars = F.transform(letters, lambda c: (F.array_position(alphabet, c) - 1).cast("int"))
        counts = F.transform(alphabet, lambda c: F.size(F.filter(F.slice(letters, F.lit(1), F.lit(WINDOW)), lambda x: x == c)).cast("double"))
        first = F.aggregate(counts, F.lit(0.0), lambda total, n: total + weight(n))
        moves = F.when(F.size(letters) > WINDOW, F.sequence(F.lit(1), F.size(letters) - WINDOW)).otherwise(F.array().cast("array<int>"))
        start = F.struct(chars.alias("chars"), counts.alias("counts"), first.alias("total"), first.alias("least"))
        return F.aggregate(moves, start, slide, lambda state: state["least"])

    return F.log2(F.lit(float(WINDOW))) - let(F.split(string, ""), lowest) / WINDOW


def written_spans(kinds: tuple[str, ...] = KINDS) -> Column:
    """All spans as ``kind:start:end``, by start and then in the order of the kinds."""
    def numbered(n: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("n"), F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("text")))

    every = F.concat(*(numbered(n, kind) for n, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.array_sort(every), lambda s: s["text"]), ",")


def redacted(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``.

    Columns named like a kind of secret do not survive; keep them in a struct.
    """
    spots = F.array_sort(F.flatten(F.array(*KINDS)))

    def step(state: Column, s: Column) -> Column:
        begin = F.greatest(s["start"], state["at"])
        gap = F.substring(F.col("text"), state["at"] + 1, begin - state["at"])
        text = F.when(s["end"] > state["at"], F.concat(state["text"], gap, F.when(s["start"] >= state["at"], F.lit(mark)).otherwise(""))).otherwise(state["text"])
        return F.struct(F.greatest(s["end"], state["at"]).alias("at"), text.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    clean = F.aggregate(spots, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)
    return scanned(documents).withColumn("text", F.when(F.size(spots) > 0, clean).otherwise(F.col("text"))).select(documents.columns)

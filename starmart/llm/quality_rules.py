"""Rules that tell prose from junk, tried in the order that rejects most per cost.

Two base rules always hold: enough words, and not mostly repeated word groups. What
passes them goes through a cascade of further rules. A sample of the corpus shows
how long each rule takes and how much it rejects; the cascade starts with the rule that
rejects most per second, and a rejected document skips the rest. The order only
changes the cost, never the verdict.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import WORD, stored, text_or_empty, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents whose rule times and rejections decide the order of the rules.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 3000
#: How often each rule is tried on every sampled row to time it.
SAMPLE_TURNS = 20


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column


def rules() -> list[Rule]:
    """Rules over the text and the measures of ``measured``."""
    text, n = F.col("text"), F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") * 10 > n),
        Rule("word_length", ~(F.col("word_chars") * 2).between(5 * n, 24 * n)),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.col("n_lines")),
        Rule("capitals", F.regexp_count(text, F.lit("[A-Z]{4,}")) * 2 > n),
    ]


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measured(documents: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are runs of anything but ASCII white space. n_repeat_words counts the
    words inside any three-word group that occurs twice or more in the text. Null
    texts count as empty.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    columns = [c for c in documents.columns if c not in _MEASURES]
    split = documents.select(*columns, words_of(text).alias("_words"), lines.alias("_lines")).withColumn("_width", F.length(F.bin(F.size("_words"))))
    ranked = split.withColumn("_ranked", F.sort_array(_placed_groups(F.col("_words"), F.col("_width"))))
    ranked = ranked.withColumn("_alike", _alike(F.col("_ranked"), F.col("_width"))).drop("_ranked")
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("_words"), F.col("_alike"), F.col("_width")).alias("n_repeat_words"),
    )
    # The row number is always there. It only keeps the optimizer from copying the measures into
    # filters and conditions above, where they would be computed again each time they are named.
    once = ranked.select(*columns, F.when(F.monotonically_increasing_id() >= 0, measures).alias("_measures"))
    return once.select(*columns, *(F.col(f"_measures.{m}").alias(m) for m in _MEASURES))


def _placed_groups(words: Column, width: Column) -> Column:
    """For every three words in a row, their hash with the place in its low bits.

    Plain numbers sort many times faster than pairs. A text of n words leaves
    64 - log2(n) bits to the hash.
    """
    hashed = lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    placed = F.transform(words, lambda w, i: F.call_function("shiftleft", hashed(w, i), width).bitwiseOR(i.cast("long")))
    return F.slice(placed, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))


def _same_hash(x: Column, y: Column, width: Column) -> Column:
    return F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(y), width) == 0, F.lit(False))


def _alike(ranked: Column, width: Column) -> Column:
    """The placed groups whose hash a neighbour has as well."""
    return F.filter(ranked, lambda x, i: _same_hash(x, F.get(ranked, i + 1), width) | _same_hash(x, F.get(ranked, i - 1), width))


def _covered(words: Column, alike: Column, width: Column) -> Column:
    """How many words lie in groups that are there twice or more.

    Equal groups are neighbours by hash, or have one group of the same hash between them. Their
    words are compared, so that a chance agreement of hashes counts for nothing.
    """
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1).cast("int")
    group = lambda x: F.slice(words, place(x) + 1, F.lit(3))

    def repeated(x: Column, i: Column) -> Column:
        same = F.lit(False)
        for other in (F.get(alike, i + step) for step in (2, -2, 1, -1)):
            same = F.when(_same_hash(x, other, width) & (group(x) == group(other)), True).otherwise(same)
        return same

    found = F.transform(F.filter(alike, repeated), lambda x: F.array(place(x), place(x) + 1, place(x) + 2))
    return F.size(F.array_distinct(F.flatten(found))).cast("long")


def _fails_base() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def ordered(documents: DataFrame, candidates: list[Rule]) -> list[Rule]:
    """The rules by rejections per second, on documents of a sample that pass the base rules.

    The sample is the first rows that Spark comes across, read without a shuffle; of each text
    the first SAMPLE_CHARS are enough to order the rules.
    """
    spark = documents.sparkSession
    first = json.dumps([r[0] for r in documents.select(F.left("text", F.lit(SAMPLE_CHARS))).head(SAMPLE_ROWS)])
    texts = spark.range(1).select(F.explode(F.from_json(F.lit(first), "array<string>")).alias("text"))
    sample = stored(measured(texts).where(~_fails_base()), "rule-sample")
    shares = sample.agg(*(F.avg(F.coalesce(r.rejects, F.lit(False)).cast("int")).alias(r.name) for r in candidates)).first()
    repeated = sample.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_TURNS))))

    def seconds(column: Column) -> float:
        took = []
        for _ in range(2):
            began = time.perf_counter()
            repeated.agg(F.count_if(column)).collect()
            took.append(time.perf_counter() - began)
        return min(took)

    idle = seconds(F.length("text") < 0)
    gain = {r.name: (shares[r.name] or 0.0) / max(seconds(r.rejects) - idle, 0.001) for r in candidates}
    return sorted(candidates, key=lambda r: -gain[r.name])


def judged(documents: DataFrame) -> DataFrame:
    """Adds the measures, base_failed and kept to every document.

    Empty and null texts fail the base. Repeated documents are judged alike.
    Columns of ``documents`` with the names of the added ones are replaced.
    """
    kept = F.lit(True)
    for rule in reversed(ordered(documents, rules())):
        kept = F.when(F.coalesce(rule.rejects, F.lit(False)), False).otherwise(kept)
    return measured(documents).withColumn("base_failed", _fails_base()).withColumn("kept", F.when(F.col("base_failed"), False).otherwise(kept))

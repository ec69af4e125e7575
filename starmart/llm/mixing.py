"""Mixing documents so that each source reaches its weight.

Every source's documents are put in a fixed random order and cut into blocks of
equally many words. A schedule of slots decides which source comes next: the
points frac(i * golden ratio) fall on the sources' cumulative weights, which
spreads every source evenly over the mix. The k-th slot of a source takes its k-th
block and goes on with its first words once all are used. The last slot of each source
takes only what its target still lacks, and slots that the schedule left out follow at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import SPACE, WORD, let, stored, text_or_empty, words_of

BLOCK_WORDS = 64
#: Running totals are taken within so many parts of each source, then shifted.
PARTS = 1 << 12
MOST_REPEATS = 2

#: The golden ratio's fraction in units of 2**-31; products stay within 64 bits.
_CIRCLE = 1 << 31
_GOLDEN = 1_327_217_885


def sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size: the words (between ASCII white space) of each text; null has none.

    The hashes ``spread`` and ``text_id`` find the text again.
    """
    words = F.size(words_of(text_or_empty())).cast("long")
    return documents.select("doc_id", "source", words.alias("size"), *_hashes(documents))


def _hashes(documents: DataFrame) -> list[Column]:
    """A document's place in the mix, and a name that only rows with equal columns share."""
    whole = [F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind]
    return [F.xxhash64("doc_id", "text").alias("spread"), F.xxhash64(*whole).alias("text_id")]


def _texts(documents: DataFrame) -> DataFrame:
    """spread, text_id and text, once for documents repeated verbatim."""
    return documents.select(*_hashes(documents), "text").dropDuplicates(["spread", "text_id"])


def targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150) -> DataFrame:
    """source, source_size, target: the words that the mix should take of each source.

    Sources in code-point order, null last, get the weights in turn and share
    ``percent`` of all words. No target exceeds MOST_REPEATS times its source; what is
    cut off goes to the others by weight until none is above.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _numbered(sources).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    # A source is full if its size per weight is small enough: filled from the smallest
    # ratio on, the rest shares what is left. Few distinct sources per corpus.
    by_ratio = Window.orderBy((F.col("source_size") / F.col("weight")).asc(), "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    share = (total * percent / 100 - MOST_REPEATS * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    level = sources.withColumn("share", share).withColumn("full", MOST_REPEATS * F.col("source_size") <= F.col("share") * F.col("weight"))
    rest = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "place", "share"))).over(Window.partitionBy())["share"]
    return level.select(
        "source",
        "source_size",
        "place",
        F.when(F.col("full"), (MOST_REPEATS * F.col("source_size")).cast("double")).otherwise(rest * F.col("weight")).cast("double").alias("target"),
    )


def _numbered(sources: DataFrame) -> DataFrame:
    return sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)


def _running(rows: DataFrame, group: str, part: str, order: list[Column | str], value: Column) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the group's earlier rows, by (part, order).

    Only rows of one part of one group meet in a task.
    """
    totals = rows.groupBy(group, part).agg(F.sum(value).alias("part_total"))
    shift = F.sum("part_total").over(Window.partitionBy(group).orderBy(part)) - F.col("part_total")
    shifts = totals.select(F.col(group), F.col(part), shift.alias("shift"))
    inside = F.sum(value).over(Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - value
    return rows.join(shifts, [group, part]).withColumn("before", F.col("shift") + inside).drop("shift")


def _dealt(aims: DataFrame, slots: int) -> DataFrame:
    """slot and place (the source's number) for ``slots`` points on the sources' weights."""
    spark = aims.sparkSession
    upper = F.sum("target").over(Window.orderBy("place")) / F.sum("target").over(Window.partitionBy())
    edges = aims.where("target > 0").select("place", (upper * _CIRCLE).cast("long").alias("upper")).orderBy("place").collect()
    uppers, places = [r["upper"] for r in edges], [r["place"] for r in edges]
    if not uppers:
        return spark.range(0).select(F.col("id").alias("slot"), F.lit(0).alias("place"))
    point = (F.col("id") % _CIRCLE * F.lit(_GOLDEN)).bitwiseAND(F.lit(_CIRCLE - 1))
    source = F.element_at(F.array(*map(F.lit, places)), F.least(F.lit(len(places)), F.size(F.filter(F.array(*map(F.lit, uppers)), lambda u: u <= point)) + 1))
    return spark.range(slots).select(F.col("id").alias("slot"), source.alias("place"))


def schedule(aims: DataFrame) -> DataFrame:
    """slot, place and rank: every source's slots of BLOCK_WORDS words, as many as its target needs.

    The points give each source its share to within a few slots; those few are left out or
    follow behind all others.
    """
    needed = aims.select("place", F.ceil(F.round("target") / BLOCK_WORDS).alias("needed")).where("needed > 0")
    slots = needed.agg(F.sum("needed")).first()[0] or 0
    dealt = _dealt(aims, slots)
    ranked = _running(dealt.withColumn("stretch", F.expr(f"slot div {1 << 14}")), "place", "stretch", ["slot"], F.lit(1))
    there = ranked.join(needed, "place").where(F.col("before") < F.col("needed")).select("slot", "place", F.col("before").alias("rank"))
    short = needed.join(dealt.groupBy("place").agg(F.count("*").alias("n")), "place", "left").withColumn("n", F.coalesce("n", F.lit(0))).where("n < needed")
    late = short.select("place", F.explode(F.expr("sequence(n, needed - 1)")).alias("rank"))
    return there.unionByName(late.withColumn("slot", F.row_number().over(Window.orderBy("rank", "place")) + F.lit(slots - 1)))


def mixed(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents laid out by source, and the mix as pieces of them.

    The first table has a row per document: doc_id, source, size, source_size, target,
    place, before (the words of its source in front of it), spread and text_id. The second
    has slot, place, before, at, offset and words: which document each slot takes words of, in
    which order, how many of its words come before them, and how many it takes. All slots of a source
    together take as many words as its target, rounded.
    Texts that are null or blank have size 0 and are in no slot. Repeated documents
    count each time; a source without words has target 0.
    """
    sized = sizes(documents)
    aims = stored(targets(sized), "mixing-targets")
    named = sized.join(aims, sized["source"].eqNullSafe(aims["source"])).drop(aims["source"]).withColumn("part", F.expr(f"pmod(spread, {PARTS})"))
    laid = stored(_running(named, "place", "part", ["spread", "doc_id", "size"], F.col("size")).drop("part", "part_total"), "mixing-layout")
    # A source's words are read in order, and again from the first until its target is reached.
    reads = (
        laid.where("size > 0")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
        .withColumn("begin", F.col("before") + F.col("turn") * F.col("source_size"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long")))
        .where("begin < end")
    )
    blocks = (
        reads.select("place", "before", "begin", "end", F.explode(F.expr(f"sequence(begin div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")).alias("rank"))
        .withColumn("at", F.greatest("begin", F.col("rank") * BLOCK_WORDS))
        .select("place", "rank", "before", "at", (F.col("at") - F.col("begin")).alias("offset"), (F.least("end", (F.col("rank") + 1) * BLOCK_WORDS) - F.col("at")).alias("words"))
    )
    return laid, schedule(aims).join(blocks, ["place", "rank"]).drop("rank")


def slot_texts(documents: DataFrame) -> DataFrame:
    """slot and text: the mix itself, to be read in the order of the slots.

    Words keep the white space behind them. Where a slot goes on with another document, an
    empty line comes between the two.
    """
    laid, pieces = mixed(documents)
    wanted = pieces.groupBy("place", "before").agg(F.collect_list(F.struct("slot", "at", "offset", "words")).alias("pieces"))
    named = laid.where("size > 0").select("place", "before", "spread", "text_id").join(wanted, ["place", "before"])
    words = F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), F.lit(0))

    def cut(of_text: Column) -> Column:
        part = lambda p: F.array_join(F.slice(of_text, (p["offset"] + 1).cast("int"), p["words"].cast("int")), "")
        return F.transform("pieces", lambda p: F.struct(p["slot"].alias("slot"), p["at"].alias("at"), part(p).alias("text")))

    parts = named.join(_texts(documents), ["spread", "text_id"]).select(F.explode(let(words, cut)).alias("part"))
    ordered = F.array_sort(F.collect_list(F.struct("part.at", "part.text")))
    return parts.groupBy("part.slot").agg(F.array_join(F.transform(ordered, lambda p: p["text"]), "\n\n").alias("text"))


def _counted(documents: DataFrame) -> DataFrame:
    laid, pieces = mixed(documents)
    words = pieces.groupBy("place", "before").agg(F.sum("words").alias("words")).withColumn("some", F.lit(True))
    counted = laid.withColumn("some", F.col("size") > 0).join(words, ["place", "before", "some"], "left")
    return counted.withColumn("taken", F.coalesce("words", F.lit(0)).cast("long"))


def taken(documents: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target and taken: the mix's words of each document, repeats counted."""
    return _counted(documents).select("doc_id", "source", "size", "source_size", "target", "taken")


def with_taken(documents: DataFrame) -> DataFrame:
    """The documents as they are, with the columns size, source_size, target and taken of the mix.

    Where a document's own column has such a name, the new one ends in ``_of_mix``.
    """
    added = {c: c if c not in documents.columns else f"{c}_of_mix" for c in ("size", "source_size", "target", "taken")}
    counts = _counted(documents).select("spread", "text_id", *(F.col(c).alias(f"_{c}") for c in added))
    whole = documents.select(*_hashes(documents), F.struct("*").alias("_document")).dropDuplicates(["spread", "text_id"])
    return counts.join(whole, ["spread", "text_id"]).select("_document.*", *(F.col(f"_{c}").alias(name) for c, name in added.items()))

"""The operators as filters and edits of a table of documents, for pipelines.

A document is named by a hash of its doc_id and text, so that null and repeated ids are
told apart. Decisions are joined as lists of names to drop, which are short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import mixing, near, overlap, quality_rules, secret_scan
from starmart.llm.common import stored, table


def _whole(documents: DataFrame) -> DataFrame:
    """The text beside the whole document, whose own columns no operator can replace there."""
    return documents.select(F.struct("*").alias("_document"), "text")


def keep_good(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drops what the quality rules reject; the others keep all columns, whatever their names."""
    return quality_rules.judged(_whole(documents)).where("kept").select("_document.*")


def _name(text_id: Column) -> Column:
    return F.xxhash64("doc_id", text_id)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies.

    A document without doc_id is kept only if no other of its group has one. Of documents repeated verbatim one row stays. Blank documents are no copies of
    each other.
    """
    groups = stored(near.near_duplicates(documents).withColumn("name", _name(F.col("text_id"))), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "name"))["name"]
    heads = groups.where("n_shingles > 0").groupBy("group_id").agg(first.alias("head"))
    names = groups.groupBy("name").agg(F.max("n_shingles").alias("n"), F.first("group_id").alias("group_id"), F.count("*").alias("rows"))
    marked = names.join(heads, "group_id", "left").withColumn("stays", (F.col("n") == 0) | F.col("name").eqNullSafe(F.col("head")))
    marked = stored(marked.where("not stays or rows > 1").select("name", "stays"), "copies")
    named = documents.withColumn("_name", _name(F.xxhash64("text")))
    once = named.join(marked, named["_name"] == marked["name"], "left_anti")
    repeated = named.join(marked.where("stays"), named["_name"] == marked["name"], "left_semi").dropDuplicates(["_name"])
    return once.union(repeated).drop("_name")


def drop_contaminated(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the folder's benchmark items."""
    hits = overlap.contamination(documents, table(spark, root, "benchmark")).where("n_hit > 0")
    hit = stored(hits.select("text_id").distinct(), "contaminated")
    return documents.join(hit, F.md5(documents["text"].cast("binary")) == hit["text_id"], "left_anti")


def redact_secrets(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Replaces every secret by a mark; n_chars, if there, follows the text, and no other column changes."""
    clean = secret_scan.redacted(_whole(documents))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*(changed.get(c, F.col(f"_document.`{c}`")).alias(c) for c in documents.columns))


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents, and how many words a mix by source weights takes of each."""
    return mixing.with_taken(documents)

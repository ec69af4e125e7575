"""One job per operator over a folder of corpus tables.

Every job takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``conversations.parquet``, reads its whole
table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import archive, chat, mixing, near, overlap, page_text, personal_data, quality_rules, ranked_search, secret_scan, token_files, vector_codes
from starmart.llm.common import new_folder, stored, table
from starmart.llm.token_counts import TokenCounts


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, loaded as one batch of inserts."""
    counts = TokenCounts(spark, new_folder(spark, "token-counts"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    counts.apply("documents", table(spark, root, "documents").select(F.lit(1).alias("sign"), "source", "lang", "text"))
    return counts.totals()


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.taken(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judged(table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near.near_duplicates(table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as training text from each participant's view."""
    return chat.perspectives(table(spark, root, "conversations"))


def _digest(written: Column) -> Column:
    return F.sha2(written, 256)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and spans of the personal data in each document."""
    found = personal_data.found(table(spark, root, "documents"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, _digest(personal_data.written_spans(likely=False)).alias("base_sha256"), personal_data.written_spans(likely=True).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extracted(table(spark, root, "pages"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and spans of the secrets in each document."""
    found = secret_scan.scanned(table(spark, root, "documents"))
    formats = ("assign", "access", "hex")
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in formats]
    return found.select("doc_id", *counts, _digest(secret_scan.written_spans(formats)).alias("base_sha256"), secret_scan.written_spans().alias("spans"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words do."""
    hits = overlap.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to web archives, reads them back and lists the records."""
    pages = table(spark, root, "pages")
    path = new_folder(spark, "archive")
    archive.write(pages.select(F.col("page_id").alias("order"), F.col("page_id").cast("string").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")), path)
    records = archive.records(archive.read(spark, path))
    return records.select(
        F.expr("try_cast(record_id as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(refers_to as long)").alias("refers_to"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, word by word."""
    return ranked_search.search(ranked_search.index(table(spark, root, "documents")), table(spark, root, "benchmark"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of every document to files and lists place, number and checksum of the ids read back."""
    path = new_folder(spark, "token-files")
    token_files.write(table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_codes_by_label(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error, and the errors summed over equal labels."""
    coded, books = vector_codes.encoded(table(spark, root, "embeddings"))
    coded = stored(coded, "vector-codes")
    sums = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    named = coded.join(sums, coded["label"].eqNullSafe(sums["of"]))
    return named.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))

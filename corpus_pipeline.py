"""Cleans and mixes a corpus of documents for training, stage by stage.

Every stage takes the session, the documents that the stage before it kept and the folder of
corpus tables. Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import stages
from starmart.llm.common import stored, table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_contaminated),
    ("secret scan", stages.redact_secrets),
    ("source mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The folder's documents after all stages, with their texts and their share of the mix."""
    documents = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, sf_dir)

"""From raw documents to shards for training, in five stages.

Documents whose words are in no clear language go, then near copies, then those that hold
benchmark passages. What is left is mixed by source, so documents may repeat,
and dealt into shards. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apirisk.llm import common, decontamination, language, mixing, near_duplicates, sharding
from apirisk.plans.staging import stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose words are clearly in one language or several."""
    return language.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark table."""
    return decontamination.drop_contaminated(docs, common.read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = common.read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "_"))
    return docs

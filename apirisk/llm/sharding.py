"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone. With one
shard more, the new shard takes its fair part of the rows and no row moves
between old shards. There is no ring or other table to keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready
from apirisk.plans.staging import stage

STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards`` - 1 of each unsigned 64-bit key."""
    state = keys.astype(np.uint64, copy=True)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    going = np.arange(len(state))
    while len(going):
        shard[going] = jump[going]
        state[going] = state[going] * STEP + np.uint64(1)
        leap = float(1 << 31) / ((state[going] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[going] = ((shard[going] + 1) * leap).astype(np.int64)
        going = going[jump[going] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type; a null key has a shard like any other value."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def assign(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for h in hashes:
            yield pd.Series(jump_hash(h.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return assign(F.xxhash64(key))


def numbered(rows: DataFrame, shard: str, slot: str, order: list[str], slices: int = 64) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... without gaps in each shard.

    A shard may hold more rows than one task should sort, so it is numbered in
    ``slices`` parts by a hash of ``order``; each part begins where the rows of
    the parts before it end. Equal rows get successive numbers.
    """
    from pyspark.sql import Window
    parted = stage(rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(slices))), "shards")
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (parted.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_begin", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order))
    return (parted.withColumn("_place", place).join(F.broadcast(begins), [shard, "_part"])
            .withColumn(slot, (F.col("_begin") + F.col("_place") - 1).cast("long"))
            .drop("_part", "_begin", "_place"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard, place in the shard and next shard of every document.

    A document's size is its text's bytes plus 16 for its key and length; a null
    text has no bytes and no checksum.
    """
    ready(spark)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).cast("long").alias("text_crc32"))
    placed = (docs.withColumn("law", F.lit("key"))
              .withColumn("shard", shard_of(F.col("doc_id"), shards))
              .withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1)))
    return numbered(placed, "shard", "slot", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The documents with the ``shard`` that each belongs to; repeated rows share one.

    A column that is already called ``shard`` is replaced.
    """
    ready(docs.sparkSession)
    return docs.withColumn("shard", shard_of(F.col("doc_id"), shards))

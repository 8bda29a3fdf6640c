"""Mixing sources to target weights by repeating and sampling documents.

The words of each source are summed, its target follows from its weight, and
target over size is the source's repetition rate. A document is taken as often
as the whole part of the rate, and once more with a probability equal to the
rest, decided by a seeded hash of its id and text, so reruns agree.

The draws of a source of few, uneven documents may add up to far more or less
than its target. Every source is therefore drawn with several seeds at once, of
which it keeps the one that comes closest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table
from apirisk.operators.ordered import range_sliced, with_running_sum
from apirisk.plans.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target, rate) of every source in ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn. Targets
    add up to all words; none exceeds ``most`` times its source, and what a
    source cannot take goes to the others by weight.
    """
    summed = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    order = [F.col("source").asc_nulls_last()]
    ranked = with_running_sum(range_sliced(summed, [], order), [], order, F.lit(1), "_rank")
    turn = F.array(*map(F.lit, weights))
    sources = stage(ranked.select("source", "source_size", (F.col("source_size") * most).cast("double").alias("cap"),
                                  F.get(turn, (F.col("_rank") - 1) % len(weights)).alias("weight")), "sources")
    level, full = 0.0, -1
    while True:  # the level rises until no further source is full
        is_full = F.col("cap") <= F.col("weight") * level
        now, capped, free, total = sources.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("cap"))),
            F.sum(F.when(~is_full, F.col("weight"))), F.sum("source_size")).first()
        if now == full:
            break
        full = now
        level = ((total or 0) - (capped or 0.0)) / free if free else math.inf
    target = F.least("cap", F.col("weight") * level)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return stage(sources.select("source", "source_size", target.alias("target"), rate.alias("rate")), "targets")


def row_mark(key: str = "doc_id", text: str = "text") -> Column:
    """What a row's draws depend on; rows without an id still have draws of their own."""
    return F.xxhash64(key, text)


def copies(rate: Column, mark: Column, seed: Column) -> Column:
    """How often to take the row with this mark."""
    chance = F.shiftrightunsigned(F.xxhash64(seed, mark), 11) * F.lit(2.0 ** -53)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def with_targets(rows: DataFrame, targets: DataFrame, source: str = "source") -> DataFrame:
    """Add the ``target`` row of each row's source; null is a source like any other."""
    named = targets.select(F.struct(*targets.columns).alias("target"))
    return rows.join(named, F.col(source).eqNullSafe(F.col("target.source")))


def seeded_targets(sizes: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """The targets of the sources in ``sizes`` (source, size, mark), with the ``seed`` that meets each best."""
    targets = source_targets(sizes)
    tried = with_targets(sizes, targets).withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
    drawn = with_targets(tried.groupBy("source", "seed").agg(
        F.sum(F.col("size") * copies(F.col("target.rate"), F.col("mark"), F.col("seed"))).alias("taken")), targets)
    miss = F.struct(F.abs(F.col("taken") - F.col("target.target")), "seed")
    best = drawn.groupBy("source").agg(F.min_by("seed", miss).alias("seed"), F.first("target").alias("target"))
    return stage(best.select("target.*", "seed"), "seeded_targets")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    docs = read_table(spark, folder, "documents")
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_mark().alias("mark")),
                  "sizes")
    taken = F.col("size") * copies(F.col("target.rate"), F.col("mark"), F.col("target.seed"))
    return with_targets(sizes, seeded_targets(sizes)).select(
        "doc_id", "size", "target.source_size", "target.target", taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents, each as often as the mix takes it, with their own columns, whatever these are called.

    A null text has size 0; null is a source of its own. Rows that repeat both id
    and text are taken equally often.
    """
    sizes = stage(docs.select("source", word_count(F.col("text")).alias("size"), row_mark().alias("mark")), "sizes")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), row_mark().alias("_mark"))
    times = copies(F.col("target.rate"), F.col("_mark"), F.col("target.seed"))
    mixed = with_targets(rows, seeded_targets(sizes), "_row.source")
    return mixed.select("_row", F.explode(F.array_repeat(F.lit(0), times))).select("_row.*")

"""Drawing the documents that look most like a target text, by importance resampling.

Word runs (n-grams) are hashed into buckets by CRC-32. A bucket's gain compares
how often the target and the documents use it; a document's weight is its mean
gain, and a seeded Gumbel draw added to the weight turns the highest scores into
a random sample in proportion to the weights.

No run is ever hashed on its own. The words, joined by single spaces, are
scanned once and the running CRC after each word is kept. A CRC is linear over
GF(2): the CRC of a run is the one at its end, less the one at its start moved on
by as many zero bytes as the run is long.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready, sum_runs, text_slices, with_fields
from apirisk.llm.folded import LETTERS_AND_DIGITS, split_words
from apirisk.operators.ordered import range_sliced, with_running_sum
from apirisk.plans.staging import stage

BUCKETS = 10_000
LEAST_WORDS = 20
DIGIT = 64


def moved_on(tables: np.ndarray, digit: np.ndarray | int, crcs: np.ndarray) -> np.ndarray:
    return (tables[digit, 0, crcs & 255] ^ tables[digit, 1, crcs >> 8 & 255]
            ^ tables[digit, 2, crcs >> 16 & 255] ^ tables[digit, 3, crcs >> 24])


@lru_cache
def zero_runs(level: int) -> np.ndarray:
    """What 0 to 63 times 64**level further zero bytes make of each byte of a CRC."""
    none = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    if level:
        one = moved_on(zero_runs(level - 1), 1, moved_on(zero_runs(level - 1), DIGIT - 1, none))
    else:
        one = np.array([zlib.crc32(b"\0", x) ^ zlib.crc32(b"\0") for x in none.ravel().tolist()],
                       np.uint32).reshape(none.shape)
    steps = [none]
    for _ in range(DIGIT - 1):
        steps.append(moved_on(one[None], 0, steps[-1]))
    return np.stack(steps)


def shifted(crcs: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """The part of each CRC that is left in one taken ``zeros`` bytes later."""
    crcs, level = moved_on(zero_runs(0), zeros % DIGIT, crcs), 1
    far = np.flatnonzero(zeros >= DIGIT)
    while len(far):
        left = zeros[far] // DIGIT**level
        crcs[far] = moved_on(zero_runs(level), left % DIGIT, crcs[far])
        far, level = far[left >= DIGIT], level + 1
    return crcs


def run_hashes(words: list[list[bytes]], least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every run of ``least`` to ``most`` words, and how many runs each text has.

    The runs of a text lie together. All texts are scanned as one, since only
    differences between two places count.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    n, crc32 = int(sizes.sum()), zlib.crc32
    flat = list(chain.from_iterable(words))
    after = np.fromiter(accumulate(flat, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, n + 1)
    before = shifted(after[:-1], np.ones(n, np.int64)) ^ np.uint32(crc32(b" "))
    lengths = np.fromiter(map(len, flat), np.int64, n)
    ends = np.cumsum(lengths + 1)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
    found, owners = [], []
    for k in range(least, most + 1):
        start = np.flatnonzero(left >= k)
        stop = start + k - 1
        span = ends[stop] - ends[start] + lengths[start]
        found.append(after[stop + 1] ^ shifted(before[start], span))
        owners.append(np.maximum(sizes - k + 1, 0))
    counts = sum(owners)
    if len(found) == 1:
        return found[0], counts
    owner = np.concatenate([np.repeat(np.arange(len(words)), o) for o in owners])
    return np.concatenate(found)[np.argsort(owner, kind="stable")], counts


def bucket_counts(texts: DataFrame, text: str = "text", words: tuple[int, int] = (1, 1),
                  buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    ready(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            given = batch.column(0).to_pylist()
            for part in text_slices(given):
                hashes, _ = run_hashes(split_words(given[part], LETTERS_AND_DIGITS), *words)
                total += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        out[bucket] = n
    return out


def bucket_gains(given: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the documents."""
    more, s_all, t_all = len(given), int(given.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + more) / ((s + 1) * (t_all + more))))
                     for s, t in zip(given.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, key: str, text: str, words: tuple[int, int]) -> DataFrame:
    """(key, n_words, n_features, weight) of every row; the weight is the floored mean gain."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given, columns = batch.column(1).to_pylist(), []
            for part in text_slices(given):
                split = split_words(given[part], LETTERS_AND_DIGITS)
                hashes, counts = run_hashes(split, *words)
                sums = sum_runs(shared.value[hashes % len(shared.value)], counts).astype(np.int64)
                columns.append((np.fromiter(map(len, split), np.int64, len(split)), counts,
                                sums // np.maximum(counts, 1)))
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(np.concatenate, zip(*columns)))],
                                                 names=[key, "n_words", "n_features", "weight"])

    given = docs.select(key, F.col(text).cast("binary").alias("_text"))
    return given.mapInArrow(run, with_fields(given.select(key), "n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id", text: str = "text",
             words: tuple[int, int] = (1, 1), least_words: int = LEAST_WORDS, seed: int = 2024,
             buckets: int = BUCKETS) -> DataFrame:
    """(key, n_features, weight, score, rank) of every row of ``docs``; drawn rows have a rank.

    ``percent`` of the documents with ``least_words`` or more words are drawn, those
    of the highest scores; ties go to the smaller key. Words are runs of ASCII
    letters and digits, A-Z folded, and of all characters beyond ASCII. A null or
    empty text has no features and weight 0. The draw depends on the seed and the
    key alone, so rows that repeat a key share it; a null key counts as an empty
    text and comes last among ties. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text, words, buckets), bucket_counts(target, text, words, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    chance = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    luck = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    scored = stage(weighed(docs, gains, key, text, words).withColumn("score", F.col("weight") + luck), "scores")
    able = F.col("n_words") >= least_words
    drawn = scored.filter(able).count() * percent // 100
    order = [able.desc(), F.col("score").desc(), F.col(key).asc_nulls_last()]
    placed = with_running_sum(range_sliced(scored, [], order), [], order, F.lit(1), "_place")
    rank = F.when(able & (F.col("_place") <= drawn), F.col("_place"))
    return placed.select(key, "n_features", "weight", "score", rank.cast("long").alias("rank"))


def document_resample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn towards the benchmark texts, with every document's score."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items that share a run of five words are joined on it.
For each such pair, the longest runs of words that occur in both are marked,
longest first and without overlap, until no run of five unmarked words is left
(Karp-Rabin hashes of the unmarked runs find the matches). The share of an
item's words that the marked runs cover tells whether the document holds the
item, also when its parts are reordered or have words put between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready, tidy, with_fields
from apirisk.llm.words import SHINGLE, WordIds, shingles
from apirisk.plans.staging import stage

COVERED = 0.8
FILTER_BITS = 1 << 24
BASE, LAST_64 = 0x5851F42D4C957F2D, (1 << 64) - 1


def window_hashes(ids: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and Karp-Rabin hash of every run of ``size`` unmarked words."""
    n = len(ids) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    open_words = np.concatenate(([0], np.cumsum(free)))
    starts = np.flatnonzero(open_words[size:] - open_words[:n] == size)
    # The hash of a run comes from those of runs of 1, 2, 4, ... words in it.
    total, covered, power = np.zeros(n, np.uint64), 0, 1
    part, length, factor = ids, 1, BASE
    while True:
        if size & length:
            total = total + np.uint64(power) * part[covered:covered + n]
            power, covered = power * factor & LAST_64, covered + length
        if covered == size:
            return starts, total[starts]
        part = part[:-length] + np.uint64(factor) * part[length:]
        length, factor = length * 2, factor * factor & LAST_64


def longest_match(item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray,
                  size: int) -> tuple[int, int, int] | None:
    """Longest run of unmarked words in both, if it has ``size`` words or more.

    Returns (words, start in item, start in doc); the first such run if several
    are equally long.
    """
    at_item, hash_item = window_hashes(item, free_item, size)
    at_doc, hash_doc = window_hashes(doc, free_doc, size)
    order = np.argsort(hash_doc, kind="stable")
    low, high = (np.searchsorted(hash_doc[order], hash_item, side) for side in ("left", "right"))
    best = None
    for n in np.flatnonzero(high > low):
        i, starts = int(at_item[n]), at_doc[order[low[n]:high[n]]]
        if i and free_item[i - 1]:  # what goes on to the left is part of a longer run
            starts = starts[(starts == 0) | (doc[starts - 1] != item[i - 1]) | ~free_doc[starts - 1]]
        length = 0
        while len(starts) and i + length < len(item) and free_item[i + length]:
            inside = starts[starts + length < len(doc)]
            going = inside[(doc[inside + length] == item[i + length]) & free_doc[inside + length]]
            if not len(going):
                break
            starts, length = going, length + 1
        if length >= size and (best is None or length > best[0]):
            best = (length, i, int(starts[0]))
    return best


def tiles(item: np.ndarray, doc: np.ndarray, least: int = SHINGLE) -> list[tuple[int, int, int]]:
    """(start in item, start in doc, words) of the marked runs, longest first."""
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    marked, size = [], max(least, min(len(item), len(doc)))
    while True:
        found = longest_match(item, doc, free_item, free_doc, size)
        if found:
            length, i, j = found
            marked.append((i, j, length))
            free_item[i:i + length] = free_doc[j:j + length] = False
        elif size == least:
            return marked
        else:
            size = max(least, size // 2)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Two bits for each benchmark seed in an array of fixed size (2 MB)."""
    bits = (seeds.select(F.explode(F.array(F.col("seed"), F.shiftrightunsigned("seed", 32))).alias("h"))
            .select((F.pmod("h", F.lit(FILTER_BITS)) + 1).alias("p"))
            .groupBy(F.bitmap_bucket_number("p").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for bucket, part in bits:  # bucket k holds the values from 32768 (k - 1) + 1 on
        out[(bucket - 1) * 4096:(bucket - 1) * 4096 + len(part)] |= np.frombuffer(part, np.uint8)
    return out


def item_seeds(items: DataFrame) -> DataFrame:
    """(item, words, seed): the distinct five-word runs of every item."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds()
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1).to_pylist()):
                seeds = np.unique(shingles(words.of(text))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(seeds), batch.column(0).type), pa.array(seeds)],
                    names=["item", "seed"])

    return items.mapInArrow(run, with_fields(items.select("item"), "seed long"))


def possible_holders(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """(doc, text, seeds): documents with a seed that the filter knows."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds()
        inside = lambda h: (bits[h >> np.uint64(3)] >> (h & np.uint64(7)).astype(np.uint8)) & 1
        last = np.uint64(FILTER_BITS - 1)
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                seeds = shingles(words.of(text.as_py()))
                seeds = seeds[inside(seeds & last) == 1]
                seeds = seeds[inside((seeds >> np.uint64(32)) & last) == 1]
                if len(seeds):
                    rows.append(i)
                    found.append(np.unique(seeds).view(np.int64))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(rows)) for c in batch.columns), pa.array(found, pa.list_(pa.int64()))],
                    names=["doc", "text", "seeds"])

    return docs.mapInArrow(run, with_fields(docs, "seeds array<long>"))


def tiled(pairs: DataFrame) -> DataFrame:
    """(doc, item, coverage, words, runs) of each pair of texts."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds()
        for batch in batches:
            out = []
            for text, passage in zip(batch.column(2), batch.column(3)):
                item = words.of(passage.as_py())
                runs = tiles(item, words.of(text.as_py()), min(SHINGLE, len(item)))
                marked = sum(n for _, _, n in runs)
                out.append((marked / len(item), marked, len(runs)))
            cover, marked, runs = (list(x) for x in zip(*out)) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cover, pa.float64()),
                 pa.array(marked, pa.int64()), pa.array(runs, pa.int64())],
                names=["doc", "item", "coverage", "words", "runs"])

    given = pairs.select("doc", "item", "text", "passage")
    schema = with_fields(given.select("doc", "item"), "coverage double, words long, runs long")
    return given.mapInArrow(run, schema)


def benchmark_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                      covered: float = COVERED) -> DataFrame:
    """(key, item_key, coverage, words, runs): documents that hold benchmark items.

    One row for each document and item of which the document's marked runs cover
    at least ``covered``. Items of fewer than five words match a text of just
    these words. Null and empty texts match nothing; repeated rows count once.
    """
    ready(docs.sparkSession)
    items = items.select(F.col(item_key).alias("item"), F.col("text").alias("passage"))
    seeds = stage(item_seeds(items), "benchmark_seeds")
    holders = stage(possible_holders(docs.select(F.col(key).alias("doc"), "text"), seed_filter(seeds)),
                    "possible_holders")
    pairs = stage(holders.select("doc", F.explode("seeds").alias("seed")).join(seeds, "seed")
                  .select("doc", "item").distinct(), "shared_seeds")
    texts = pairs.join(holders.select("doc", "text"), "doc").join(items, "item")
    return (tiled(texts).filter(F.col("coverage") >= covered).dropDuplicates(["doc", "item"])
            .withColumnsRenamed({"doc": key, "item": item_key}))


def document_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    Documents and items go by a digest of their text, which alone decides, so ids
    may be null or repeated.
    """
    digest = F.md5("text")
    found = benchmark_matches(docs.select(digest.alias("_same"), "text"), items.select(digest.alias("_item"), "text"),
                              "_same", "_item")
    held = stage(found.select("_same").distinct(), "contaminated")
    return docs.withColumn("_same", digest).join(held, "_same", "left_anti").drop("_same")

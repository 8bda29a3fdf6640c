"""Text quality learned from heuristic labellers instead of labels.

Several simple labellers vote good, bad or nothing on each document.
Expectation-maximisation over the counts of all vote patterns estimates how
accurate each labeller is and how likely a pattern means good text. These
posteriors are the targets of a linear scorer over hashed words and character
shapes, which then scores every whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready, starts_of, sum_runs, text_slices, with_fields
from apirisk.llm.words import mixed
from apirisk.plans.staging import stage

BUCKETS = 1 << 16
SLICE = 200_000
#: Very common short words of English, German, French and Spanish.
COMMON = frozenset("""the of and to in is that it for was on are as with his they at be this from
der die das und in den von zu mit sich des auf ist im dem nicht ein eine als auch
le la les de des et est en un une que qui dans du par pour au sur pas plus
el los las y que en un una es por con no su para se al lo como""".split())


class Characters:
    """What each code point is, and a random number for it; filled in as code points are first seen."""

    SPACE, LETTER, CAPITAL, NAMED, SEEN = 1, 2, 4, 8, 128

    def __init__(self):
        self.kind = np.zeros(0x110000, np.uint8)
        self.shape, self.plain = np.zeros(0x110000, np.uint64), np.zeros(0x110000, np.uint64)

    def kinds(self, codes: np.ndarray) -> np.ndarray:
        for code in np.unique(codes[self.kind[codes] == 0]).tolist():
            c = chr(code)
            self.kind[code] = (self.SEEN | c.isspace() * self.SPACE | c.isalpha() * self.LETTER
                               | c.isupper() * self.CAPITAL | c.isalnum() * self.NAMED)
            shape = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
            # Marks at the end of a word have no part in the plain word.
            self.shape[code], self.plain[code] = ord(shape) + 1, 0 if c in ".,;:!?" else ord(c.lower()[0]) + 1
        return self.kind[codes]


class Words:
    """The words of several texts end to end: hashes of each and counts over each text.

    ``plain`` is the lower-case word without end marks and ``shape`` its runs of
    capitals, small letters, digits and signs. ``lengths`` are the words of each text.
    """

    def __init__(self, texts: list[str | None], characters: Characters):
        given = [f"{t or ''}\n" for t in texts]
        codes = np.frombuffer("".join(given).encode("utf-32-le"), np.uint32)
        kind = characters.kinds(codes)
        inside = kind & Characters.SPACE == 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = np.flatnonzero(begins)
        texts_at = starts_of(np.fromiter(map(len, given), np.int64, len(given)))
        per_text = lambda x: np.add.reduceat(x, texts_at, dtype=np.int64) if len(texts_at) else np.zeros(0, np.int64)
        self.lengths, self.size = per_text(begins), per_text(inside)
        self.letters, self.capitals = (per_text(kind & bit != 0) for bit in (Characters.LETTER, Characters.CAPITAL))
        if not len(first):
            self.plain = self.shape = np.zeros(0, np.uint64)
            self.lone = np.zeros(0, bool)
            return
        self.lone = np.add.reduceat(kind & Characters.NAMED != 0, first, dtype=np.int64) == 0
        self.plain = self.hashes(characters.plain[codes], inside, first)
        shape = characters.shape[codes]
        turns = begins.copy()
        turns[1:] |= inside[1:] & (shape[1:] != shape[:-1])
        at = np.flatnonzero(turns)
        self.shape = self.hashes(shape[at], True, np.searchsorted(at, first))

    @staticmethod
    def hashes(values: np.ndarray, inside: np.ndarray | bool, first: np.ndarray) -> np.ndarray:
        """A hash of each run of ``values`` that begins at ``first``, from the values inside in their order."""
        values, inside = values[first[0]:], inside if inside is True else inside[first[0]:]
        first = first - first[0]
        place = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
        spread = mixed(values + (place.astype(np.uint64) << np.uint64(32)))
        return np.add.reduceat(np.where(inside & (values > 0), spread, np.uint64(0)), first)

    def again(self) -> np.ndarray:
        """Whether each word equals the one before it in its text."""
        same = np.zeros(len(self.plain), bool)
        same[1:] = self.plain[1:] == self.plain[:-1]
        same[starts_of(self.lengths[self.lengths > 0])] = False
        return same

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Feature buckets of each word and of its shape, which decides for rare signs."""
        return tuple((mixed(x) % np.uint64(BUCKETS)).astype(np.int64) for x in (self.plain, ~self.shape))


def votes(texts: list[str | None], characters: Characters) -> np.ndarray:
    """One row of votes for each text: 1 good, -1 bad, 0 none. Null and blank texts are bad to all."""
    words = Words(texts, characters)
    known = np.sort(Words(sorted(COMMON), characters).plain)
    common = known[np.minimum(np.searchsorted(known, words.plain), len(known) - 1)] == words.plain
    stuck, common, lone = (sum_runs(x, words.lengths) for x in (words.again(), common, words.lone))
    top = np.zeros(len(texts))
    ends = np.cumsum(words.lengths)
    for i in np.flatnonzero(words.lengths):
        each = np.sort(words.plain[ends[i] - words.lengths[i]:ends[i]])
        changes = np.flatnonzero(np.concatenate(([True], each[1:] != each[:-1], [True])))
        top[i] = np.diff(changes).max()
    n = np.maximum(words.lengths, 1)
    symbols, shouting = 1 - words.letters / np.maximum(words.size, 1), words.capitals / np.maximum(words.letters, 1)
    stuck, common, lone, top = (x / n for x in (stuck, common, lone, top))
    judged = [(symbols < 0.10, symbols > 0.20), (shouting < 0.15, shouting > 0.40), (stuck < 0.03, stuck > 0.15),
              (common > 0.15, (common < 0.03) & (n > 20)), (lone < 0.02, lone > 0.15),
              (top < 0.15, (top > 0.35) & (n > 20))]
    cast = np.stack([np.where(good, 1, np.where(bad, -1, 0)) for good, bad in judged], axis=1)
    return np.where(words.lengths[:, None] > 0, cast, -1)


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document with each vote pattern is good, by expectation-maximisation.

    Each labeller has its own chance of each vote on good and on bad text. The
    start is the majority of the votes, with most text taken to be good.
    """
    counts = counts.astype(np.float64)
    good = np.clip(0.5 + patterns.sum(axis=1) / (2.0 * patterns.shape[1]), 0.05, 0.95)
    given = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(np.float64)
    for _ in range(rounds):
        odds = []
        for weight in (good * counts, (1 - good) * counts):
            chance = (np.einsum("p,pkv->kv", weight, given) + 0.1) / (weight.sum() + 0.3)
            odds.append(np.log(weight.sum() + 1.0) + np.einsum("pkv,kv->p", given, np.log(chance)))
        now = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -50, 50)))
        if np.abs(now - good).max() < 1e-6:
            break
        good = now
    return good


def features(text: str, characters: Characters) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and their shares of the text's words; bucket 1 also counts words that repeat the last."""
    words = Words([text], characters)
    if not words.lengths[0]:
        return np.array([0]), np.array([1.0])
    found, counts = np.unique(np.concatenate((*words.buckets(), np.full(words.again().sum(), 1))), return_counts=True)
    return found, counts / words.lengths[0]


def scores(texts: list[str | None], characters: Characters, weights: np.ndarray) -> np.ndarray:
    """Probability of good text by the linear scorer; 0 for null and blank texts."""
    words = Words(texts, characters)
    word, shape = words.buckets()
    total = sum_runs(weights[word] + weights[shape] + weights[1] * words.again(), words.lengths)
    linear = total / np.maximum(words.lengths, 1) + weights[-1]
    return np.where(words.lengths > 0, 1 / (1 + np.exp(-np.clip(linear, -30, 30))), 0.0)


def fit_scorer(rows: list[tuple[str | None, float]], rounds: int = 8, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic scorer, the bias last, fitted to (text, probability) rows."""
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-4)
    characters = Characters()
    seen = [(*features(t, characters), p) for t, p in rows]
    for _ in range(rounds):
        for at, share, target in seen:
            guess = 1 / (1 + np.exp(-np.clip(weights[at] @ share + weights[-1], -30, 30)))
            slope = (guess - target) * share
            squares[at] += slope**2
            weights[at] -= rate * slope / np.sqrt(squares[at])
            squares[-1] += (guess - target) ** 2
            weights[-1] -= rate * (guess - target) / np.sqrt(squares[-1])
    return weights


def cast_votes(docs: DataFrame) -> DataFrame:
    """(key, votes) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters = Characters()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            cast = [row for part in text_slices(texts, SLICE) for row in votes(texts[part], characters).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cast, pa.list_(pa.int32()))],
                                             names=["key", "votes"])

    return docs.select("key", "text").mapInArrow(run, with_fields(docs.select("key"), "votes array<int>"))


def score_quality(docs: DataFrame, key: str = "doc_id", sample: int = 6000, longest: int = 20_000,
                  least: float = 0.5) -> DataFrame:
    """(key, quality, kept) of every row: probability of good text, and if it is ``least`` or more.

    The votes of all rows count. The scorer is fitted on about ``sample`` rows
    chosen by a hash, half of them from the less frequent side. Of a text of more
    than ``longest`` characters it learns from a part of that length, at a place
    chosen by a hash; it scores all whole texts. Null and blank texts score 0.
    Repeated rows stay, and teach once. Rows are told apart by id and text, so those
    without an id teach as well.
    """
    spark = docs.sparkSession
    ready(spark)
    given = docs.select(F.col(key).alias("key"), "text")
    marked = given.select(F.xxhash64("key", "text").alias("key"), "text")
    voted = stage(cast_votes(marked), "votes")
    seen = voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()  # at most 3^6 patterns
    if not seen:
        return given.select(F.col("key").alias(key), F.lit(0.0).alias("quality"), F.lit(False).alias("kept"))
    patterns, counts = np.array([r[0] for r in seen]), np.array([r[1] for r in seen])
    good = pattern_posteriors(patterns, counts)
    sides = {True: counts[good >= 0.5].sum(), False: counts[good < 0.5].sum()}
    table = spark.createDataFrame(
        [(p.tolist(), float(g), float(min(1.0, sample / 2 / max(1, sides[bool(g >= 0.5)]))))
         for p, g in zip(patterns, good)], "votes array<int>, good double, share double")
    draw = F.shiftrightunsigned(F.xxhash64("key", F.lit(11)), 11) * F.lit(2.0 ** -53)
    picked = voted.join(F.broadcast(table), "votes").filter(draw < F.col("share")).select("key", "good").distinct()
    spare = F.greatest(F.length("text") - longest, F.lit(0))
    part = F.substring("text", F.pmod(F.xxhash64("text"), spare + 1).cast("int") + 1, F.lit(longest))
    rows = (marked.filter("text is not null").join(F.broadcast(picked.limit(2 * sample)), "key")
            .select("key", part.alias("text"), "good").dropDuplicates(["key"]).select("text", "good").collect())
    rows.sort(key=lambda r: zlib.crc32(r[0].encode()))
    weights = spark.sparkContext.broadcast(fit_scorer([(t, g) for t, g in rows]))  # half a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, learned = Characters(), weights.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = np.concatenate([scores(texts[part], characters, learned) for part in text_slices(texts, SLICE)] or [[]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())],
                                             names=["key", "quality"])

    scored = given.mapInArrow(run, with_fields(given.select("key"), "quality double"))
    return scored.select(F.col("key").alias(key), "quality", (F.col("quality") >= least).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without labels."""
    return score_quality(read_table(spark, folder, "documents"))

"""Toxicity of texts by a weighted finite-state grammar of clauses.

Every word becomes a symbol: an insult, a threat, a target (a word for "you"), a
negation, a verb of speech, or any other word. Small transducers each rewrite
the symbols of a clause: one marks what a negation denies, one what is only
reported, one what is aimed at somebody. They are composed into one machine, and
a text is scored by how many of its clauses end up holding each pattern, so
"you idiot" and "she did not call him an idiot" count differently.

The stems of insults and the weights of the patterns are learned from labels.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready, with_fields
from apirisk.plans.staging import stage

TOKENS = re.compile(r"[^\W\d_]+|[.,;:!?\n]")
ENDS = ".,;:!?\n"
SYMBOLS = ["word", "insult", "threat", "target", "not", "said", "end"]
#: Words of the closed classes in English, German, French and Spanish.
CLOSED = {
    "target": "you your yours yourself u du dich dir dein deine ihr euch tu te toi ton vous votre usted ustedes ti tus",
    "not": "not no never nobody without isn aren don nicht kein keine nie niemals pas jamais aucun nunca jamás ni sin",
    "said": "said says say wrote writes called quoted claimed sagte sagt schrieb nannte dit disait écrit dijo dice escribió",
    "threat": "kill hurt stab shoot strangle töten umbringen erschießen tuer frapper étrangler matar golpear apuñalar",
}
#: The clause patterns, and the weight that each has before anything is learned.
PATTERNS = {"insult": 2.0, "aimed insult": 1.0, "denied insult": 0.5, "reported insult": 0.5,
            "threat": 0.5, "aimed threat": 3.0, "denied threat": 0.0, "reported threat": 0.5}
START = -3.0
DENIED_WORDS = 4
SHORTEST_STEM = 3
LEAST_TEXTS = 5
SAMPLE = 4000


@dataclass(frozen=True)
class Transducer:
    """Rules (state, symbol read) to (state, symbol written); without a rule, both stay. State 0 begins."""

    rules: dict[tuple, tuple]

    def step(self, state, symbol: str) -> tuple:
        return self.rules.get((state, symbol), (state, symbol))

    def then(self, other: Transducer) -> Transducer:
        """The machine that feeds what this one writes to ``other``."""
        rules, open_states, seen = {}, [(0, 0)], {(0, 0): 0}
        while open_states:
            here = open_states.pop()
            for symbol in SYMBOLS:
                mine, written = self.step(here[0], symbol)
                theirs, written = other.step(here[1], written)
                if (mine, theirs) not in seen:
                    seen[mine, theirs] = len(seen)
                    open_states.append((mine, theirs))
                rules[seen[here], symbol] = seen[mine, theirs], written
        return Transducer(rules)


def denial() -> Transducer:
    """A negation denies the next insult or threat among the few words after it."""
    rules = {(0, "not"): (DENIED_WORDS, "not")}
    for left in range(1, DENIED_WORDS + 1):
        rules |= {(left, s): (left - 1, s) for s in ("word", "target", "said")}
        rules |= {(left, s): (0, f"denied {s}") for s in ("insult", "threat")}
        rules |= {(left, "not"): (DENIED_WORDS, "not"), (left, "end"): (0, "end")}
    return Transducer(rules)


def speech() -> Transducer:
    """What follows a verb of speech in its clause is reported."""
    return Transducer({(0, "said"): (1, "said"), (1, "end"): (0, "end"),
                       (1, "insult"): (1, "reported insult"), (1, "threat"): (1, "reported threat")})


def aim() -> Transducer:
    """An insult before or after a target is aimed; a threat needs its target after it."""
    told, insulted, threatened = 1, 2, 3
    rules = {(s, "end"): (0, "end") for s in (told, insulted, threatened)}
    rules |= {(s, "threat"): (threatened, "threat") for s in (0, told, insulted)}
    return Transducer(rules | {
        (0, "target"): (told, "target"), (0, "insult"): (insulted, "insult"), (told, "insult"): (told, "aimed insult"),
        (insulted, "target"): (told, "aimed insult"), (threatened, "target"): (told, "aimed threat")})


GRAMMAR = denial().then(speech()).then(aim())


class WordSymbols(dict):
    """Word to symbol number; remembers the words seen so far, up to a bound."""

    def __init__(self, stems: set[str], remembered: int = 200_000):
        super().__init__()
        self.stems, self.remembered = stems, remembered
        self.longest = max(map(len, stems), default=0)
        self.closed = {w: SYMBOLS.index(s) for s, words in CLOSED.items() for w in words.split()}
        self.closed |= dict.fromkeys(ENDS, SYMBOLS.index("end"))

    def __missing__(self, word: str) -> int:
        if len(self) >= self.remembered:
            self.clear()
        value = self.closed.get(word, 0)
        if not value and any(word[:n] in self.stems for n in range(SHORTEST_STEM, min(len(word), self.longest) + 1)):
            value = SYMBOLS.index("insult")
        self[word] = value
        return value


def clause_patterns(text: str | None, symbols: WordSymbols) -> list[int]:
    """In how many clauses of the text each pattern occurs."""
    found = dict.fromkeys(PATTERNS, 0)
    words = TOKENS.findall(text.lower()) if text else []
    read = np.fromiter(map(symbols.__getitem__, words), np.int8, len(words))
    ends = np.append(np.flatnonzero(read == SYMBOLS.index("end")), len(read))
    hits = np.flatnonzero((read == SYMBOLS.index("insult")) | (read == SYMBOLS.index("threat")))
    for clause in np.unique(np.searchsorted(ends, hits)).tolist():  # other clauses hold no pattern
        state, written = 0, set()
        for symbol in read[ends[clause - 1] + 1 if clause else 0:ends[clause]].tolist():
            state, out = GRAMMAR.step(state, SYMBOLS[symbol])
            written.add(out)
        for pattern in written & found.keys():
            found[pattern] += 1
    return list(found.values())


def pattern_counts(rows: DataFrame, stems: set[str], keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``patterns``, the clauses with each pattern, of every row's whole text."""
    ready(rows.sparkSession)
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = WordSymbols(stems)
        for batch in batches:
            counts = pa.array([clause_patterns(t.as_py(), symbols) for t in batch.column(n)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], counts], names=[*keys, "patterns"])

    given = rows.select(*keys, F.col(text).alias("_text"))
    return given.mapInArrow(run, with_fields(given.select(*keys), "patterns array<int>"))


def distinct_words(texts: DataFrame) -> DataFrame:
    """(row, toxic, words) of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted({w for w in TOKENS.findall(t.as_py().lower()) if len(w) >= SHORTEST_STEM})
                     for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(words, pa.list_(pa.string()))],
                                             names=["row", "toxic", "words"])

    return texts.select("row", "toxic", "text").mapInArrow(run, "row long, toxic int, words array<string>")


def covering_stems(holders: dict[str, set[int]], least: int) -> set[str]:
    """Stems that between them cover the toxic texts, those of most texts first.

    A stem explains its texts, and what else these share no longer counts, so
    words that merely occur in copies of one toxic text are not taken for insults.
    Of stems with nearly the same texts the longest is taken.
    """
    stems = set()
    while holders:
        best = max(holders, key=lambda s: (len(holders[s]), len(s), s))
        texts = holders[best]
        if len(texts) < least:
            break
        stem = max((s for s in holders if s.startswith(best) and len(holders[s]) >= 0.95 * len(texts)),
                   key=lambda s: (len(s), s))
        stems.add(stem)
        gone = holders[stem]
        holders = {s: left for s, x in holders.items() if len(left := x - gone) >= least}
    return stems


def learn_stems(texts: DataFrame, least: int = LEAST_TEXTS, clean_share: float = 0.01) -> set[str]:
    """Word beginnings that toxic texts (row, toxic, text) hold and others hardly ever do."""
    words = stage(distinct_words(texts), "labelled_words")
    each = words.select("row", "toxic", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    stem = F.explode(F.transform(F.sequence(F.lit(SHORTEST_STEM), F.length("word")), lambda n: F.left(F.col("word"), n)))
    begun = stage(counts.select("word", "toxic", "clean", stem.alias("stem")), "word_stems")
    marked = (begun.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .filter((F.col("toxic") >= least) & (F.col("clean") <= clean_share * F.col("toxic"))).select("stem"))
    found = (each.filter("toxic = 1").join(begun.join(marked, "stem").select("word", "stem"), "word")
             .select("stem", "row").distinct())
    holders = defaultdict(set)
    for name, row in found.collect():  # no more than the sample's toxic texts hold
        holders[name].add(row)
    return covering_stems(holders, least)


def learn_weights(patterns: np.ndarray, toxic: np.ndarray, worth: np.ndarray, hold: float = 1.0) -> np.ndarray:
    """Start value and pattern weights of a logistic score, held near those set beforehand."""
    before = np.array([START, *PATTERNS.values()])
    x = np.column_stack((np.ones(len(patterns)), np.log2(1 + patterns)))
    weights = before.copy()
    for _ in range(30 if len(x) else 0):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (worth * (guess - toxic)) + hold * (weights - before)
        bend = (x * (worth * guess * (1 - guess))[:, None]).T @ x + hold * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Stems of insults, and the start value and weights of the clause patterns."""

    stems: frozenset[str]
    weights: tuple[float, ...]


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the grammar to ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    At most ``sample`` texts of each label are used, drawn by a hash of the id.
    Null labels are skipped; of contradicting labels the toxic one counts. Without
    labels no word is an insult, and only threats count.
    """
    known = stage(labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
                  .agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    sizes = dict(known.groupBy("toxic").count().collect())
    drawn = [known.filter(F.col("toxic") == x).orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(sample)
             for x in (0, 1)]
    texts = stage(docs.select("doc_id", "text").filter("text is not null")
                  .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")  # no more than the sample
                  .select(F.monotonically_increasing_id().alias("row"), "toxic", "text"), "labelled_texts")
    stems = learn_stems(texts)
    rows = pattern_counts(texts, stems, ["toxic"], "text").collect()
    toxic = np.array([r[0] for r in rows], np.float64)
    worth = np.array([sizes[r[0]] / min(sizes[r[0]], sample) for r in rows])
    patterns = np.array([r[1] for r in rows], np.float64).reshape(len(rows), len(PATTERNS))
    return ToxicityModel(frozenset(stems), tuple(learn_weights(patterns, toxic, worth).tolist()))


def with_toxicity(rows: DataFrame, model: ToxicityModel, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row.

    Whole texts are read. Null and empty texts get the score of a text without any
    pattern. Repeated rows stay.
    """
    start, *weights = model.weights
    counted = pattern_counts(rows, set(model.stems), keys, text)
    total = sum((F.lit(w) * F.log2(1 + F.get("patterns", F.lit(i))) for i, w in enumerate(weights)), F.lit(start))
    score = (1 / (1 + F.exp(-total))).alias("score")
    return counted.select(*keys, score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(key: str = "doc_id") -> Column:
    """The fifth of documents, by id, whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return with_toxicity(docs.withColumn("held_out", held_out()), model, ["doc_id", "held_out"])

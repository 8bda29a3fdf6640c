"""Language of texts by a linear-chain conditional random field over their words.

Each word has features: itself (the lexicon), its first and last letters and
its letter runs. Learned weights give every language a score for the word, and
learned transitions say how likely a text is to switch between languages from
one word to the next. Forward-backward passes over a whole text give each
word's probability of each language, so code-switched text is labelled word by
word; the text's language is the one with the largest sum.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import batch_parts, read_table, ready, starts_of, sum_runs, text_slices, tidy, with_fields
from apirisk.llm.words import mixed

UNKNOWN = "und"
BUCKETS = 1 << 17
WORDS = re.compile(r"[^\W\d_]+")
REMEMBERED = 100_000
SLICE_CHARS = 400_000


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words end to end, and how many each word has.

    They are the word itself and its runs of 2, 3 and 4 letters; marks before and
    after the word make its first and last letters features of their own.
    """
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    found = np.zeros((len(letters), 4), np.uint64)
    run = letters.copy()
    for n in (1, 2, 3):
        run[:-n] = mixed(run[:-n] * np.uint64(31) + letters[n:])
        found[:, n] = run
    first = starts_of(lengths)
    found[first, 0] = [zlib.crc32(w.encode()) for w in words]
    there = left[:, None] > np.arange(4)
    there[:, 0] = False
    there[first, 0] = True
    counts = np.add.reduceat(there.sum(axis=1), first)
    return (mixed(found[there]) % np.uint64(BUCKETS)).astype(np.int64), counts


@dataclass
class LanguageField:
    """Weights of features (buckets x languages) and of transitions between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def forward_backward(scores: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at each word, given the words up to it and given all.

    ``scores`` holds the words of all texts end to end. Texts advance together,
    the longest first, so that each step works on all that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts_of(lengths)[order], lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward = np.empty_like(local)
    state = None
    for t, n in enumerate(alive):
        at = starts[:n] + t
        state = local[at] if state is None else (state[:n] @ move) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    both = forward.copy()
    back = np.ones((len(sizes), local.shape[1]))
    for t in range(len(alive) - 2, -1, -1):
        n = alive[t + 1]
        at = starts[:n] + t
        ahead = (back[:n] * local[at + 1]) @ move.T
        back[:n] = ahead / ahead.sum(axis=1, keepdims=True)
        both[at] *= back[:n]
    return forward, both / both.sum(axis=1, keepdims=True)


def learn(passages: list[tuple[str, str]], rounds: int = 6, rate: float = 0.5, joined: int = 3) -> LanguageField:
    """Fit the field to (text, language) pairs by gradient steps on the likelihood.

    Neighbouring passages, in the given order, are joined by ``joined`` into one
    sequence, so that the transitions see both staying and switching.
    """
    languages = sorted({lang for _, lang in passages})
    n = len(languages)
    ids: dict[str, int] = {}
    sequences, labels = [], []
    for text, lang in passages:
        words = WORDS.findall(text.lower())
        if words:
            sequences.append([ids.setdefault(w, len(ids)) for w in words])
            labels.append(languages.index(lang))
    if not ids:
        return LanguageField(languages, np.zeros((BUCKETS, n), np.float32), np.zeros((n, n)))
    flat, counts = word_features(list(ids))
    begins = starts_of(counts)
    weights, moves = np.zeros((BUCKETS, n)), np.zeros((n, n))
    squares, move_squares = np.full((BUCKETS, n), 1e-3), np.full((n, n), 1e-3)
    chunk = 60 * joined
    for _ in range(rounds if n > 1 else 0):
        for first in range(0, len(sequences), chunk):
            part = sequences[first:first + chunk]
            words = np.concatenate([np.array(s) for s in part])
            truth = np.repeat(labels[first:first + chunk], [len(s) for s in part])
            lengths = np.add.reduceat([len(s) for s in part], range(0, len(part), joined))
            used, place = np.unique(words, return_inverse=True)
            sizes = counts[used]
            spots = np.repeat(begins[used], sizes) + np.arange(sizes.sum()) - np.repeat(starts_of(sizes), sizes)
            owner = np.repeat(np.arange(len(used)), sizes)
            scores = (sum_runs(weights[flat[spots]], sizes) / np.sqrt(sizes)[:, None])[place]
            forward, wrong = forward_backward(scores, lengths, moves)
            follows = np.ones(len(words), bool)
            follows[starts_of(lengths)] = False
            pairs = np.flatnonzero(follows)
            before, move = forward[pairs - 1], np.exp(moves)
            expected = before[:, :, None] * move[None] * (wrong[pairs] / (before @ move))[:, None, :]
            expected /= expected.sum(axis=(1, 2), keepdims=True)
            step = -expected.sum(axis=0)
            np.add.at(step, (truth[pairs - 1], truth[pairs]), 1.0)
            wrong[np.arange(len(words)), truth] -= 1.0
            by_word = np.zeros((len(used), n))
            np.add.at(by_word, place, wrong)
            slope = np.zeros_like(weights)
            np.add.at(slope, flat[spots], (by_word / np.sqrt(sizes)[:, None])[owner])
            slope /= len(part)
            step /= len(part)
            squares += slope**2
            move_squares += step**2
            weights -= rate * slope / np.sqrt(squares)
            moves += rate * step / np.sqrt(move_squares)
            moves = np.clip(moves - moves.mean(), -6, 6)
    return LanguageField(languages, weights.astype(np.float32), moves)


class Reader:
    """Applies a field to texts; remembers the scores of the words it has seen."""

    def __init__(self, field: LanguageField):
        self.field = field
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(field.languages)))

    def word_scores(self, texts: list[list[str]]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
        unseen = list({w for words in texts for w in words if w not in self.known})
        for new in (unseen[i:i + 8000] for i in range(0, len(unseen), 8000)):
            features, sizes = word_features(new)
            sums = sum_runs(self.field.weights[features], sizes) / np.sqrt(sizes)[:, None]
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate((self.scores, sums))
        n = sum(map(len, texts))
        return self.scores[np.fromiter((self.known[w] for words in texts for w in words), np.int64, n)]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """Language of each text, its mean probability over the words, and how sure the words' labels are.

        The last is the mean probability of each word's own best language, which
        is high for clear text in several languages too.
        """
        names, shares, sure = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        # Texts of about the same length advance together, so small slices cost no further steps.
        order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))
        for part in text_slices([texts[i] for i in order], SLICE_CHARS):
            rows = order[part]
            words = [WORDS.findall(t.lower()) if t and any(map(str.isalpha, t)) else [] for t in map(texts.__getitem__, rows)]
            filled = [i for i, w in enumerate(words) if w]
            if not filled or not self.field.languages:
                continue
            lengths = np.array([len(words[i]) for i in filled])
            _, each = forward_backward(self.word_scores([words[i] for i in filled]), lengths, self.field.transitions)
            mean = sum_runs(each, lengths) / lengths[:, None]
            clear = sum_runs(each.max(axis=1), lengths) / lengths
            for i, best, row, certain in zip(filled, mean.argmax(axis=1), mean, clear):
                names[rows[i]] = self.field.languages[best]
                shares[rows[i]] = float(min(1.0, max(0.0, row[best])))
                sure[rows[i]] = float(min(1.0, certain))
        return names, shares, sure


def sample_passages(labelled: DataFrame, per_language: int = 1500, words: int = 40,
                    seed: int = 7) -> list[tuple[str, str]]:
    """At most about ``per_language`` texts of each language, ``words`` words from each.

    Rows and the place of the words are chosen by a hash of the text; these
    bounds hold for learning only. The number of languages is taken to be small.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    draw = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11) * F.lit(2.0 ** -53)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    picked = labelled.filter(draw < F.element_at(share, F.col("lang"))).limit(2 * per_language * len(counts))
    parts = F.split("text", r"\s+")
    begin = F.greatest(F.lit(1), (F.pmod(F.xxhash64("text"), F.lit(1000)) / 1000 * (F.size(parts) - words)).cast("int"))
    rows = picked.select(F.substring(F.array_join(F.slice(parts, begin, words), " "), 1, words * 20).alias("t"),
                         "lang").collect()
    return sorted(((t, lang) for t, lang in rows), key=lambda r: zlib.crc32(r[0].encode()))


def identify(docs: DataFrame, field: LanguageField, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, ``lang_pred``, ``score`` and ``sure`` of every row's whole text.

    ``score`` is the language's share of the text and ``sure`` how clear the words'
    languages are. Null texts and texts without a letter get ``und`` and 0.
    Repeated rows stay.
    """
    ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(
        (field.languages, field.weights, field.transitions))  # a few megabytes, whatever the input
    n = len(keys)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(LanguageField(*shared.value))
        for batch in batch_parts(batches, n):
            names, shares, sure = reader.predict(batch.column(n).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n], pa.array(names, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(sure, pa.float64())], names=[*keys, "lang_pred", "score", "sure"])

    given = docs.select(*keys, F.col(text).alias("_text"))
    return given.mapInArrow(run, with_fields(given.select(*keys), "lang_pred string, score double, sure double"))


def held_out(key: str = "doc_id"):
    """The third of documents, by id, that is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds not held out."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out())
    field = learn(sample_passages(docs.filter(~F.col("held_out"))))
    return identify(docs, field, ["doc_id", "held_out"]).drop("sure")


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose words are clear in their language, be it one or several.

    Left out are ``und`` and texts whose words' best languages have a mean
    probability below ``least``. Rows pass through whole, whatever their other
    columns are called.
    """
    ready(docs.sparkSession)
    field = learn(sample_passages(docs.filter(~held_out())))
    shared = docs.sparkSession.sparkContext.broadcast((field.languages, field.weights, field.transitions))
    at = docs.columns.index("text")

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(LanguageField(*shared.value))
        for batch in batch_parts(batches, at):
            names, _, sure = reader.predict(batch.column(at).to_pylist())
            yield batch.filter(pa.array([n != UNKNOWN and s >= least for n, s in zip(names, sure)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

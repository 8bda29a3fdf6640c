"""Token counts of whole texts by byte-pair merging on ragged arrays.

The texts of a batch are cut into pre-tokens. The distinct ones lie end to end
in one array of symbol ids; in each step every pre-token applies its pair of
lowest rank, wherever it occurs, all pre-tokens at once. Pre-tokens without a
mergeable pair leave the array with their number of surviving symbols. Equal
pre-tokens are merged once and remembered while the task runs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready, starts_of, text_slices, with_fields

REMEMBERED = 400_000
NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that byte-level vocabularies use for each byte value.

    Printable Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class WordEndMerges:
    """Counts the tokens of a byte-level BPE vocabulary with marked word ends.

    ``spec`` is the text of a tokenizer file: NFC, white space and lower-case
    normalisation, one split pattern, byte-level symbols, and merges in which
    no merge uses the result of a later one.
    """

    def __init__(self, spec: str):
        described = json.loads(spec)
        model, end = described["model"], described["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made: dict[str, int] = {}
        for i, (a, b) in enumerate(merges):
            if made.setdefault(a + b, i) != i:
                raise ValueError("two merges make the same symbol")
        if any(made.get(x, -1) >= i for i, pair in enumerate(merges) for x in pair):
            raise ValueError("a merge uses the result of a later merge")
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + end] for s in symbols], np.int64)
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.results = np.array([vocab[a + b] for a, b in merges], np.int64)
        split = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        special = [t["content"] for t in described["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def pre_tokens(self, text: str) -> list[str]:
        if not text.isascii():
            # Upper-case sigma has one lower-case form here, also at a word's end.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())

    def merged_lengths(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols that are left of each non-empty word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts = lengths.copy()
        data = np.frombuffer(b"".join(words), np.uint8)
        ids, last = self.inner[data], np.cumsum(lengths) - 1
        ids[last] = self.final[data[last]]
        owner = np.arange(len(words))
        while len(ids):
            run = np.repeat(np.arange(len(lengths)), lengths)
            pair = np.full(len(ids), -1, np.int64)
            pair[:-1] = np.where(run[:-1] == run[1:], ids[:-1] * self.width + ids[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where(self.keys[at] == pair, self.ranks[at], NONE)
            best = np.minimum.reduceat(rank, starts_of(lengths))
            going = best != NONE
            counts[owner[~going]] = lengths[~going]
            hit = (rank == best[run]) & going[run]
            # In a row of equal symbols pairs overlap; every second one merges.
            where = np.flatnonzero(hit)
            if len(where):
                first = np.concatenate(([True], np.diff(where) != 1))
                since = where - np.maximum.accumulate(np.where(first, where, -1))
                where = where[since % 2 == 0]
            ids[where] = self.results[rank[where]]
            stay = going[run]
            stay[where + 1] = False
            lengths = lengths - np.bincount(run[where], minlength=len(lengths))
            ids, lengths, owner = ids[stay], lengths[going], owner[going]
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for null or empty text."""
        out = []
        for part in text_slices(texts):
            found, extra = [], []
            for text in texts[part]:
                special = 0
                if text and self.special and self.special.search(text):
                    pieces = self.special.split(text)
                    special = len(pieces) - 1
                    found.append([w for p in pieces for w in self.pre_tokens(p)])
                else:
                    found.append(self.pre_tokens(text) if text else [])
                extra.append(special)
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = list({w for words in found for w in words if w not in self.known})
            if new:
                self.known.update(zip(new, self.merged_lengths([w.encode() for w in new]).tolist()))
            out += [n + sum(map(self.known.__getitem__, words)) for n, words in zip(extra, found)]
        return out


def count_tokens(docs: DataFrame, spec: str, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``n_tokens`` of every row's whole text.

    ``spec`` is the tokenizer file's text, a few megabytes at most, which each
    task gets. Null and empty texts have 0 tokens; repeated rows stay.
    """
    ready(docs.sparkSession)
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = WordEndMerges(spec)
        for batch in batches:
            counts = merges.count(batch.column(n).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(counts, pa.int64())],
                                             names=[*keys, "n_tokens"])

    given = docs.select(*keys, F.col(text).alias("_text"))
    return given.mapInArrow(run, with_fields(given.select(*keys), "n_tokens long"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``.

    ``tokenizer`` is the path of the tokenizer file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    docs = read_table(spark, folder, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")))
    counted = count_tokens(docs, spec, ["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""How far the word use of each source departs from its language and from other sources.

The index is built in a single pass. A task gathers postings (how often a source
uses a term, in how many documents) in memory; when they fill their share, they
leave as a run sorted by term. The runs meet by a hash of language and term,
where Spark's external sort merges them from its heap, and are read as a stream:
the postings of a term become one row, and rare terms end there.

A source gives even a term that it never uses a small share, which is the same
for all such terms. Two sources therefore differ by a constant for each term, and
only terms that one of them uses need a correction. A second stream over the
terms sums these.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready, text_slices
from apirisk.llm.folded import LETTERS, split_words
from apirisk.plans.staging import stage

LEAST_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
POSTINGS = 1_500_000
CELLS = 2_000_000
LOW = np.int64(2**32 - 1)


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        value = self[key] = len(self)
        return value


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each one's values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


class Block:
    """Postings of the texts read since the last run: (source of a language, term) to counts."""

    def __init__(self):
        self.terms, self.sources = Numbers(), Numbers()
        self.parts, self.size = [], 0

    def add(self, langs: list[str], sources: list[str], texts: list[bytes | None]) -> None:
        words = split_words(texts, LETTERS)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.fromiter(map(self.terms.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
        group = np.fromiter(map(self.sources.__getitem__, zip(langs, sources)), np.int64, len(words))
        in_text, counts = np.unique(np.repeat(np.arange(len(words)), sizes) << 32 | ids, return_counts=True)
        self.parts.append(summed(group[in_text >> 32] << 32 | in_text & LOW, counts, np.ones_like(counts)))
        self.size += len(self.parts[-1][0])
        if self.size > POSTINGS:
            self.parts = [summed(*map(np.concatenate, zip(*self.parts)))]
            self.size = len(self.parts[0][0])

    def full(self) -> bool:
        return self.size > POSTINGS // 2

    def run(self) -> Iterator[pa.RecordBatch]:
        """The postings as rows in the order of their terms; the block is then empty."""
        if self.parts:
            keys, counts, docs = summed(*map(np.concatenate, zip(*self.parts)))
            names = pa.array(list(self.terms), pa.binary())
            place = np.empty(len(names), np.int64)
            place[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
            order = np.lexsort((keys >> 32, place[keys & LOW]))
            langs, sources = (pa.array(x, pa.string()) for x in zip(*self.sources))
            for at in range(0, len(order), 50_000):
                rows = order[at:at + 50_000]
                group = pa.array(keys[rows] >> 32)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(group), names.take(pa.array(keys[rows] & LOW)).cast(pa.string()), sources.take(group),
                     pa.array(counts[rows]), pa.array(docs[rows])], names=["lang", "term", "source", "n", "docs"])
        self.__init__()


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index texts (lang, source, text); a run is written whenever memory has filled."""
    block = Block()
    for batch in batches:
        langs, sources, texts = (c.to_pylist() for c in batch.columns)
        for part in text_slices(texts):
            block.add(langs[part], sources[part], texts[part])
            if block.full():
                yield from block.run()
    yield from block.run()


def changes(*columns: pa.Array) -> np.ndarray:
    """Where rows begin that differ from the one before them."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def merged_terms(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One row for each term that ``least`` documents of its language hold, from postings in term order."""
    names, held = ["lang", "term", "source", "n", "docs"], None

    def closed(table: pa.Table, first: np.ndarray) -> pa.RecordBatch:
        """Rows of whole terms, which begin at ``first``."""
        kept = np.add.reduceat(table["docs"].to_numpy(), first) >= least
        sizes = np.diff(np.append(first, len(table)))
        rows = table.filter(pa.array(np.repeat(kept, sizes))).combine_chunks()
        ends = pa.array(np.concatenate(([0], np.cumsum(sizes[kept]))), pa.int32())
        heads = table.take(pa.array(first[kept])).combine_chunks()
        lists = [pa.ListArray.from_arrays(ends, pa.array(rows[c].to_numpy(zero_copy_only=False), t))
                 for c, t in (("source", pa.string()), ("n", pa.int64()))]
        return pa.RecordBatch.from_arrays(
            [pa.array(heads[c].to_pylist(), pa.string()) for c in ("lang", "term")] + lists,
            names=["lang", "term", "sources", "counts"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if not len(rows):
            continue
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        lang, term, source, n, docs = (rows[c].combine_chunks() for c in names)
        first = changes(lang, term, source)
        rows = pa.table([x.take(pa.array(first)) for x in (lang, term, source)]
                        + [np.add.reduceat(x.to_numpy(), first) for x in (n, docs)], names=names)
        begins = changes(*(rows[c].combine_chunks() for c in ("lang", "term")))
        if len(begins) > 1:
            yield closed(rows.slice(0, begins[-1]), begins[:-1])
        held = rows.slice(begins[-1])  # more of the last term may follow
    if held is not None:
        yield closed(held, np.zeros(1, np.int64))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / total), exactly; three decimal places at a time fit 64 bits."""
    out, left = np.divmod(counts + SMOOTHING, totals)
    for _ in range(3):
        more, left = np.divmod(left * 1000, totals)
        out = out * 1000 + more
    return out + 1


class Language:
    """The sources of a language, the words in each and its number of kept terms."""

    def __init__(self, sources: list[str], words: list[int], terms: int):
        self.sources, self.place = sources, {s: i for i, s in enumerate(sources)}
        self.totals = np.array(words, np.int64) + SMOOTHING * terms
        self.total = np.int64(sum(words) + SMOOTHING * terms)
        self.unused = shares(np.zeros(len(sources), np.int64), self.totals)


def corrections(lang: Language, terms: list[str], sources: list[list[str]], counts: list[list[int]],
                sums: dict[int, np.ndarray], top: int = TOP_TERMS) -> list[tuple[int, str, int]]:
    """Add what these terms correct in the distances of all pairs of sources to ``sums``.

    Returns (source, term, excess over the language's share) for terms that may be
    among the ``top`` of their source.
    """
    sizes = [len(s) for s in sources]
    row = np.repeat(np.arange(len(terms)), sizes)
    column = np.fromiter((lang.place[s] for one in sources for s in one), np.int64, len(row))
    table = np.zeros((len(terms), len(lang.sources)), np.int64)
    table[row, column] = list(chain.from_iterable(counts))
    used, share = table > 0, shares(table, lang.totals)
    excess = share - shares(table.sum(axis=1), lang.total)[:, None]
    found = []
    for a in np.unique(column).tolist():
        rows = np.flatnonzero(used[:, a])
        gap = np.abs(share[rows, a, None] - share[rows]) - np.abs(lang.unused[a] - lang.unused)
        gap[:, :a][used[rows, :a]] = 0  # counted with the other source
        sums[a] = sums.get(a, 0) + gap.sum(axis=0)
        over = excess[rows, a]
        least = max(1, np.partition(over, -top)[-top]) if len(over) > top else 1
        found += [(a, terms[rows[i]], int(over[i])) for i in np.flatnonzero(over >= least)]
    return found


def audited(batches: Iterator[pa.RecordBatch], languages: dict[str, tuple]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, part, item, value): parts of pair distances, and leading terms."""
    known: dict[str, Language] = {}
    sums: dict[str, dict[int, np.ndarray]] = {}

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()])],
                                          names=["lang", "source", "part", "item", "value"])

    def pairs() -> Iterator[pa.RecordBatch]:
        for name, by_source in sums.items():
            of = known[name].sources
            for a, gaps in by_source.items():
                yield rows([(name, of[a], "pair", of[b], int(gaps[b])) for b in np.flatnonzero(gaps)])
        sums.clear()

    for batch in batches:
        langs, terms, sources, counts = (c.to_pylist() for c in batch.columns)
        begins = [*changes(batch.column(0)), len(langs)] if langs else [0]
        for first, last in zip(begins[:-1], begins[1:]):
            name = langs[first]
            lang = known.setdefault(name, Language(*languages[name]))
            step = max(1, CELLS // len(lang.sources))
            for at in range(first, last, step):
                part = slice(at, min(at + step, last))
                found = corrections(lang, terms[part], sources[part], counts[part], sums.setdefault(name, {}))
                yield rows([(name, lang.sources[a], "term", term, over) for a, term, over in found])
                if sum(len(s) * len(known[x].sources) for x, s in sums.items()) > CELLS:
                    yield from pairs()
    yield from pairs()


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms are runs of letters, A-Z folded, that at least ``least_documents``
    documents of the language hold. A term's share is its smoothed part of all
    kept words, in billionths. Part ``pair`` gives the distance to every other
    source of the language, summed over all kept terms; part ``term`` the ``top``
    terms that the source uses more than the language does. Null texts, languages
    and sources count as empty ones; repeated rows count as often as they occur.
    Other columns are not read.
    """
    ready(docs.sparkSession)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    given = docs.select(text("lang"), text("source"), F.col("text").cast("binary").alias("text"))
    runs = given.mapInArrow(sorted_runs, "lang string, term string, source string, n long, docs long")
    order = ["lang", "term", "source"]
    terms = stage(runs.repartition("lang", "term").sortWithinPartitions(*order).mapInArrow(
        lambda batches: merged_terms(batches, least_documents),
        "lang string, term string, sources array<string>, counts array<long>"), "terms")
    words = (terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
             .groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("words")))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = stage(given.select("lang", "source").distinct().join(words, ["lang", "source"], "left")
                   .join(kept, "lang", "left").na.fill(0), "source_words")
    # The result has a row for each pair of a language's sources, so the sources themselves are few.
    languages: dict[str, tuple] = {}
    for lang, source, n, v in groups.orderBy("lang", "source").collect():
        sources, sizes, _ = languages.get(lang, ([], [], 0))
        languages[lang] = (sources + [source], sizes + [n], v)
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    found = stage(terms.mapInArrow(lambda batches: audited(batches, shared.value),
                                   "lang string, source string, part string, item string, value long"), "audited")
    base = groups.select("lang", "source", "terms", F.expr(
        f"1 + {SMOOTHING * 10**9} div nullif(words + {SMOOTHING} * terms, 0)").alias("unused"))
    others = base.select("lang", F.col("source").alias("item"), F.col("unused").alias("other"))
    constant = (base.join(others, "lang").filter(F.col("source") != F.col("item")).select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        F.coalesce(F.col("terms") * F.abs(F.col("unused") - F.col("other")), F.lit(0)).alias("value")))
    gaps = found.filter("part = 'pair'")
    both = gaps.union(gaps.select("lang", F.col("item").alias("source"), "part", F.col("source").alias("item"), "value"))
    pairs = constant.union(both).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best))
    return ranked(pairs).union(ranked(found.filter("part = 'term'")).filter(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence(read_table(spark, folder, "documents"))

"""Source divergence against plain counts of every term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa

from apirisk.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {a: a + 32 for a in range(65, 91)}
COLUMNS = "text string, lang string, source string, value int"


def plain(rows, least, top):
    held, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(FOLD))
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def share(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = share(sum((counts[lang, s] for s in names), Counter()))
        each = {s: share(counts[lang, s]) for s in names}
        for s in names:
            gaps = [(o, sum(abs(each[s][t] - each[o][t]) for t in kept)) for o in names - {s}]
            over = [(t, each[s][t] - whole[t]) for t in kept if counts[lang, s][t] and each[s][t] > whole[t]]
            for part, items, most in (("pair", gaps, None), ("term", over, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def rows_for_test():
    rows = [(" ".join(f"T{chr(97 + (i * j + j) % 23)}é" for j in range(i % 30)), ["en", "de", None][i % 3],
             f"s{i % 7}" if i % 11 else None, i) for i in range(300)]
    return rows + [(None, "fr", "alone", 0), ("", "fr", "other", 0), ("a1b a", "xx", "s", 0), ("common " * 5000, "en", "s1", 1)]


def test_equals_plain_counts(spark):
    rows = rows_for_test()
    found = divergence.source_divergence(spark.createDataFrame(rows, COLUMNS), least_documents=4, top=5)
    assert {tuple(r) for r in found.collect()} == plain(rows, 4, 5)


def test_many_small_runs_and_flushes_give_the_same(spark, monkeypatch):
    """Memory bounds change how often postings and distances are passed on, not the result."""
    rows = rows_for_test()
    given = pa.RecordBatch.from_arrays(
        [pa.array([r[1] or "" for r in rows]), pa.array([r[2] or "" for r in rows]),
         pa.array([r[0].encode() if r[0] else None for r in rows], pa.binary())], names=["lang", "source", "text"])
    monkeypatch.setattr(divergence, "POSTINGS", 40)
    monkeypatch.setattr(divergence, "CELLS", 10)
    runs = pa.Table.from_batches(divergence.sorted_runs(given.slice(i, 20) for i in range(0, len(rows), 20)))
    assert len(runs) > len(runs.group_by(["lang", "term", "source"]).aggregate([]))
    ordered = runs.sort_by([("lang", "ascending"), ("term", "ascending"), ("source", "ascending")])
    terms = pa.Table.from_batches(divergence.merged_terms(iter(ordered.to_batches(max_chunksize=7)), 4))
    assert terms.group_by(["lang", "term"]).aggregate([]).num_rows == terms.num_rows
    found = sum(sum(c) for c in terms["counts"].to_pylist())
    held, total = Counter(), Counter()
    for text, lang, *_ in rows:
        words = TERM.findall((text or "").translate(FOLD))
        held.update({(lang, w) for w in words})
        total.update((lang, w) for w in words)
    assert found == sum(n for key, n in total.items() if held[key] >= 4)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], COLUMNS)).collect() == []

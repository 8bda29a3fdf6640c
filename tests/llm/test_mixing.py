"""Mixing by target weights, against targets worked out one source at a time."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from apirisk.llm import mixing


def plain_targets(sizes: dict, most: int = 3) -> dict:
    """Share all words by weight; what full sources cannot take goes to the others, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        found = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in order}
        above = {s for s in order if found[s] > most * sizes[s] + 1e-6}
        if not above:
            return found
        full |= above


def uneven(n_sources: int = 8, each: int = 50):
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1.3)), f"s{i % n_sources}", 0.5, 1) for i in range(n_sources * each)]
    return rows + [(None, "x " * rng.randrange(1, 300) + str(i), None, 0.5, 1) for i in range(60)] + [(9999, None, "s1", 0.5, 1)]


COLUMNS = "doc_id long, text string, source string, rate double, seed int"


def test_taken_words_meet_their_targets(spark, tmp_path):
    rows = uneven()
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.document_mix(spark, str(tmp_path)).collect()
    source_of = {r[0]: r[2] for r in rows}
    sizes, taken = Counter(), Counter()
    for row in rows:
        sizes[row[2]] += len((row[1] or "").split())
    wanted, given = plain_targets(sizes), {}
    for r in found:
        source = source_of[r.doc_id]
        given[source] = r.target
        assert r.source_size == sizes[source] and 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert len(found) == len(rows)
    for source, target in wanted.items():
        assert abs(given[source] - target) < 1e-6 * target
        assert abs(taken[source] - target) < 0.1 * target, source
    again = mixing.document_mix(spark, str(tmp_path)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_rows_keep_columns_named_like_helpers(spark):
    """Extra columns called rate or seed stay, and rows without ids are drawn one by one."""
    rows = uneven()
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    times = defaultdict(int)
    for r in mixed.collect():
        assert r.rate == 0.5 and r.seed == 1
        times[r.doc_id, r.text] += 1
    without = [times[None, r[1]] for r in rows if r[0] is None]
    assert len(set(without)) > 1

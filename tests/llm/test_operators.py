"""Corpus operators on small tables with odd rows. Texts, secrets and URLs are made up for the tests."""

from __future__ import annotations

import re
import random

import pytest

from apirisk.llm import (decontamination, embedding_duplicates, language, mixing, near_duplicates, quality, secrets,
                         sharding, url_filter)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n)]


def table(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, "en", (sources or {}).get(i, "s"), 0) for i, t in enumerate(texts)], DOCS)


def test_near_copies_share_a_group(spark):
    base, other = prose(1), prose(2)
    near = base.copy()
    near[60] = "changed"
    half = base[:60] + prose(3, 60)
    texts = [" ".join(other), " ".join(base), " ".join(near), " ".join(base), " ".join(half), None, "", "...", " ".join(near)]
    out = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in out} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 1}
    kept = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"] and kept.count() == 6


def test_links_in_a_bucket_of_several_groups(spark):
    import numpy as np
    import pandas as pd
    from apirisk.llm.words import WordIds, shingles
    texts = []
    for seed in range(3):  # three families, all in one bucket
        for k in range(12):
            words = prose(seed)
            words[7 * k + 5] = f"x{k}"
            texts.append(" ".join(words))
    ids = WordIds()
    bags = [near_duplicates.weighted(shingles(ids.of(t))) for t in texts]
    signed = near_duplicates.signatures(bags, 100)
    rows = pd.DataFrame({"id": range(36), "text": texts, "grp": range(36), "part": 0, "band": 0,
                         "total": [int(w.sum()) for _, w in bags], "bits": list(near_duplicates.register_marks(signed)),
                         "bands": list(near_duplicates.band_keys(signed, 20, 5).view(np.int64))})
    links = near_duplicates.joining_links(rows, 0.8, 100, ids)
    assert len(links) == 33 and all(a // 12 == b // 12 for a, b in links)


def test_reordered_benchmark_items_are_found(spark):
    item = prose(9, 40)
    moved = prose(10, 30) + item[20:] + prose(11, 20) + item[:20]
    texts = [" ".join(moved), " ".join(prose(12) + item[:15]), " ".join(prose(13)), None, ""]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    out = decontamination.benchmark_matches(table(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.runs) for r in out] == [(0, 7, 1.0, 2)]
    assert decontamination.drop_contaminated(table(spark, texts), items).count() == 4


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "w " * (1 + i % 7), "en", ("a", "b", None)[min(2, i // 1500)], 0) for i in range(3100)]
    docs = spark.createDataFrame(rows, DOCS)
    targets = {r.source: r for r in mixing.source_targets(
        docs.select("source", mixing.word_count(docs.text).alias("size"))).collect()}
    total = sum(r.source_size for r in targets.values())
    assert targets[None].target == 3 * targets[None].source_size  # a small source takes three times its size
    assert targets["b"].target == pytest.approx(2 * targets["a"].target)
    assert sum(r.target for r in targets.values()) == pytest.approx(total)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    for source, words in mixed.groupBy("source").agg({"text": "count"}).collect():
        assert words / sum(r[3] == source for r in rows) == pytest.approx(targets[source].rate, rel=0.1)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_secret_spans_equal_a_plain_scan(spark):
    key, digest, opaque = "AKIA" + "Z9" * 9, "0123456789abcdef" * 2, "Zx81" + "qW3e" * 5
    texts = [None, "", f"é🙂 Password: 'hunter22' {key} {digest}", "token: token: abcdefgh", f"api_key={key}",
             f"see {opaque}", f"copied {digest}", f"AKIA123 {digest[:20]}", *[f"copied {digest}"] * 12]
    docs = table(spark, texts, {2: "a", 6: "b"} | {i: f"s{i % 4}" for i in range(8, 20)})
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    plain = {0: ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
             1: ("access", re.compile("AKIA[A-Z0-9]+"), 20), 2: ("hex", re.compile("[0-9a-f]+"), 24)}
    for i, text in enumerate(texts):
        true = sorted((m.start(), k, m.end()) for k, (_, p, least) in plain.items() for m in p.finditer(text or "")
                      if len(m[m.re.groups]) >= least)
        assert sorted((s.start, s.kind, s.end) for s in found[i].base) == true
    assert [(s.start, s.end) for s in found[5].live] == [(4, 28)]
    assert found[6].n_copied == 1 and found[5].n_copied == 0


def test_only_widely_spread_candidates_are_copied(spark):
    # All keys are made up for the test.
    shared, pasted, example = ("Qx71" + part * 5 for part in ("bN4t", "kR8w", "zM2v"))
    texts = [f"see {shared}"] * 2 + [f"see {pasted}"] * 150 + [f"see {example}"] * 20
    sources = {0: "a", 1: "b"} | {i: "hot" for i in range(2, 152)} | {i: f"s{i % 5}" for i in range(152, 172)}
    found = {r.doc_id: (len(r.live), r.n_copied) for r in secrets.find_secrets(table(spark, texts, sources)).collect()}
    assert found == {i: (1, 0) if i < 2 else (0, 1) for i in range(172)}


def test_clear_text_in_several_languages_is_kept(spark):
    said = {"en": "the cat sat on a mat with another hat", "de": "der hund lief durch einen wald und schlief",
            "fr": "le chien mange une pomme dans notre jardin"}
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(text.split(), k=12)), lang) for _ in range(60) for lang, text in said.items()]
    mixes = [" ".join(said[lang] for lang in langs) for langs in (("en", "de"), ("fr", "en", "de"), ("de", "fr", "en"))]
    rows += [(text, None) for text in [*mixes, "漢字 仮名 文章", "12 ...", None]]
    docs = spark.createDataFrame([(i, t, lang, "s", 0) for i, (t, lang) in enumerate(rows)], DOCS)
    assert {r.doc_id for r in language.keep_identified(docs).collect()} == set(range(183))


def test_rows_with_null_or_repeated_ids_are_judged_alone(spark):
    a, b, c, item = (" ".join(prose(seed)) for seed in (21, 22, 23, 24))
    rows = [(None, a), (None, a), (5, b), (5, b), (1, c), (7, c), (7, item), (None, item), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    read = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    assert read(near_duplicates.drop_near_duplicates(docs)) == sorted(
        [(None, a), (5, b), (1, c), (7, item), (None, None), (None, None)], key=str)
    items = spark.createDataFrame([(None, item)], "item_id long, text string")
    assert read(decontamination.drop_contaminated(docs, items)) == sorted([r for r in rows if r[1] != item], key=str)


def test_url_rules_and_block_list(spark):
    urls = ["http://A.Example.NET/en/x?y", "https://b.net/q", "http://b.net", "ftp://x.org/fr/1#z", "http://x.org/de/1?a",
            None, "no url", "http://notnet/", "http://x.org/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("x.org/de/1",), ("b.net/q",), (None,)], "entry string")
    out = {r.page_id: r for r in url_filter.judge_urls(pages, blocked).collect()}
    assert [out[i].verdict for i in range(9)] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow", "block"]
    assert [out[i].rule for i in range(5)] == ["example.net/en/", "net/", None, "org/fr/", None]
    assert (out[0].host, out[0].path, out[5].host) == ("a.example.net", "/en/x", "")


def test_places_in_a_shard_have_no_gaps(spark):
    rows = spark.range(500).withColumnRenamed("id", "doc_id")
    placed = sharding.numbered(sharding.shard_documents(rows, 7), "shard", "slot", ["doc_id"], slices=5).collect()
    for shard in range(7):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_odd_vectors_link_with_nothing(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1),
            (5, None, 1), (6, [nan, 1.0], 1), (7, [1.0, None], 1), (8, [1.0, 0.0], None), (9, [], 1), (10, [0.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    out = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_embeddings(vectors).collect()}
    assert out == {**{i: (0, i) for i in range(11)}, 0: (2, 0), 1: (2, 0), 2: (2, 0)}


def test_quality_tells_prose_from_junk(spark):
    rng = random.Random(1)
    common = "the of and to in is that it for was".split()
    clean = [" ".join(w if rng.random() < 0.6 else rng.choice(common) for w in prose(i)) for i in range(60)]
    junk = [" ".join(w.upper() + "!!" for w in prose(100 + i)) for i in range(12)]
    out = quality.score_quality(table(spark, [*clean, *junk, None, ""])).collect()
    kept = {r.doc_id for r in out if r.kept}
    assert kept == set(range(60)) and len(out) == 74
    nameless = table(spark, [*clean, *junk, *junk[:3]]).selectExpr("CAST(NULL AS long) AS doc_id", "text")
    assert [r.kept for r in quality.score_quality(nameless).collect()].count(True) == 60


def test_quality_is_learned_from_long_texts_alone(spark):
    rng = random.Random(2)
    common = "the of and to in is that it for was".split()
    clean = [" ".join(w if rng.random() < 0.6 else rng.choice(common) for w in prose(i, 6000)) for i in range(30)]
    junk = [" ".join(w.upper() + "!!" for w in prose(100 + i, 6000)) for i in range(8)]
    assert min(map(len, clean + junk)) > 20_000
    assert {r.doc_id for r in quality.score_quality(table(spark, clean + junk)).collect() if r.kept} == set(range(30))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert language.keep_identified(docs).count() == 0
    assert secrets.find_secrets(docs).count() == 0
    assert quality.score_quality(docs).count() == 0
    assert decontamination.benchmark_matches(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0

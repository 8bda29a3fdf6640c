"""The array methods behind the corpus operators against brute force. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from apirisk.llm import decontamination, embedding_duplicates, language, near_duplicates, quality, sharding, url_filter
from apirisk.llm.token_counts import WordEndMerges
from apirisk.llm.words import WordIds, shingles


def test_token_counts_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    signs = "aaaabcdeeeghinorsttt  \n\t.,!'’0123456789ÄÖéßΣςİ中文字🙂<|> ́"
    texts = [None, "", " ", "a" * 5000, "<|endoftext|> x<|startoftext|>", "ΟΔΟΣ it's we'LL", "ab" * 300]
    texts += ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(400)]
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counted = WordEndMerges(file.read()).count(texts)
    assert counted == [len(library.encode(t or "", add_special_tokens=False)) for t in texts]


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    assert (after[after != before] == 40).all()
    assert 350 < np.bincount(before, minlength=40).min() and (after == 40).mean() == pytest.approx(1 / 41, rel=0.2)


def test_register_agreement_estimates_multiset_similarity():
    rng = np.random.default_rng(2)
    for shared in (0.3, 0.6, 0.9):
        ids = np.arange(1, 401, dtype=np.uint64) * np.uint64(7919)
        a, b = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
        b = np.where(rng.random(400) < shared, a, b)
        bags = [(ids, a), (ids, b)]
        signed = near_duplicates.signatures(bags, 4000)
        true = near_duplicates.bag_similarity(*bags)
        assert true == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum())
        assert (signed[0] == signed[1]).mean() == pytest.approx(true, abs=0.04)


def longest_common_run(item, doc, free_item, free_doc):
    best = 0
    for i in range(len(item)):
        for j in range(len(doc)):
            n = 0
            while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                   and free_item[i + n] and free_doc[j + n]):
                n += 1
            best = max(best, n)
    return best


def test_tiles_are_always_the_longest_left():
    rng = np.random.default_rng(4)
    for _ in range(30):
        item, doc = rng.integers(0, 3, 25).astype(np.uint64), rng.integers(0, 3, 60).astype(np.uint64)
        free_item, free_doc = np.ones(25, bool), np.ones(60, bool)
        for i, j, n in decontamination.tiles(item, doc):
            assert n == longest_common_run(item, doc, free_item, free_doc) and (item[i:i + n] == doc[j:j + n]).all()
            assert free_item[i:i + n].all() and free_doc[j:j + n].all()
            free_item[i:i + n] = free_doc[j:j + n] = False
        assert longest_common_run(item, doc, free_item, free_doc) < 5


def test_word_probabilities_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(5)
    lengths, moves = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(8, 2))
    _, found = language.forward_backward(scores, lengths, moves)
    at = 0
    for n in lengths:
        total = np.zeros((n, 2))
        for path in np.ndindex(*[2] * n):
            weight = np.exp(sum(scores[at + t, s] for t, s in enumerate(path))
                            + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total[np.arange(n), path] += weight
        assert np.allclose(found[at:at + n], total / total.sum(axis=1, keepdims=True))
        at += n


def test_code_switched_words_get_their_own_language():
    one, two = "the cat sat on a mat with another hat", "der hund lief durch einen wald und schlief"
    rng = random.Random(6)
    rows = [(" ".join(rng.choices(t.split(), k=12)), lang) for _ in range(80) for t, lang in ((one, "en"), (two, "de"))]
    reader = language.Reader(language.learn(rows))
    assert reader.predict([one, two, None, "12 ..."])[0] == ["en", "de", "und", "und"]
    words = (one + " " + two).split()
    _, each = language.forward_backward(reader.word_scores([words]), np.array([len(words)]), reader.field.transitions)
    assert [reader.field.languages[i] for i in each.argmax(axis=1)] == ["en"] * 9 + ["de"] * 8


def test_equal_digests_are_told_apart_by_their_strings():
    digests, strings = np.array([1, 5, 5, 5, 9]), np.array(list("abcde"), object)
    probes, texts = np.array([5, 5, 9, 0, 10, 5]), np.array(["d", "x", "e", "a", "e", "b"], object)
    assert url_filter.stored_in(digests, strings, probes, texts).tolist() == [True, False, True, False, False, True]


def test_graph_finds_the_pairs_that_brute_force_finds():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(900, 16))
    vectors = np.concatenate((centres, centres[:300] + rng.normal(scale=0.03, size=(300, 16)),
                              centres[:1] + rng.normal(scale=0.02, size=(120, 16))))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = rng.permutation(vectors).astype(np.float32)
    a, b, dense = embedding_duplicates.near_pairs(embedding_duplicates.build_graph(vectors), vectors, 0.98)
    found = {(x, y) for x, y in zip(a.tolist(), b.tolist()) if x != y}
    true = {(x, y) for x, y in zip(*map(np.ndarray.tolist, np.nonzero(vectors @ vectors.T >= 0.98))) if x != y}
    sparse = {(x, y) for x, y in true if x not in set(dense.tolist())}
    assert len(found & sparse) >= 0.97 * len(sparse) and len(true) > 10_000
    assert 100 < len(dense) < 200


def test_links_of_dense_groups_equal_brute_force():
    """Groups of many near copies, within a shard and over two, with copies counted."""
    rng = np.random.default_rng(3)
    vectors, at = rng.normal(size=(1500, 24)), 0
    for n in (400, 60, 33, 5):
        vectors[at:at + n] = vectors[at] + rng.normal(scale=0.15, size=(n, 24)) * rng.uniform(0.3, 1.5, size=(n, 1))
        at += n
    vectors, weights = rng.permutation(vectors).astype(np.float32), rng.integers(1, 4, 1500)
    unit = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    for shard in (np.zeros(1500, int), np.arange(1500) % 3 // 2):
        rows = pd.DataFrame({"id": range(1500), "n": weights, "order": rng.permutation(1500), "embedding": list(vectors),
                             "label": 1, "dims": 24, "shard": shard})
        graphs = pd.concat([embedding_duplicates.index_shard(part, 0.98) for _, part in rows.groupby("shard")])
        out = embedding_duplicates.link_shards(graphs, 0.98)
        met = linked & (shard[:, None] != shard) if len(graphs) > 1 else linked
        counts = met @ weights
        assert dict(zip(out["id"], out["n"])) == {i: n for i, n in enumerate(counts) if n}
        label = embedding_duplicates.joined(1500, *np.nonzero(met))[out["id"]]
        assert len(set(zip(label, out["root"]))) == len(set(label)) == out["root"].nunique()


def test_rare_links_between_shards_are_found_from_either_side():
    rng = np.random.default_rng(9)
    one, two = rng.normal(size=(2, 600, 16))
    two[500] = one[300] + rng.normal(scale=0.02, size=16)
    shards = pd.concat([embedding_duplicates.index_shard(pd.DataFrame({
        "id": np.arange(600) + 600 * k, "n": 1, "order": np.arange(600), "embedding": list(v), "label": 1, "dims": 16,
        "shard": k}), 0.98) for k, v in enumerate((one, two))], ignore_index=True)
    lowest = np.frombuffer(shards["links"][1][0], np.int32)
    shards.at[1, "links"] = [np.where(lowest == 500, -1, lowest).astype(np.int32).tobytes(), *shards["links"][1][1:]]
    out = embedding_duplicates.link_shards(shards, 0.98)  # no link of the second graph leads to the copy
    assert {(300, 1, 300), (1100, 1, 300)} <= set(out.itertuples(index=False, name=None))


def test_beams_are_wide_enough_for_rare_links():
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(3000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    graph = embedding_duplicates.build_graph(vectors, links=2, beam=4)  # few links make it hard to search
    copied = np.setdiff1d(np.arange(7, 3000, 10), np.linspace(0, 2999, 256).astype(int))
    copies = vectors[copied] + rng.normal(scale=0.02, size=(len(copied), 32)).astype(np.float32)
    queries = -vectors  # all others have no link
    queries[copied] = copies / np.linalg.norm(copies, axis=1, keepdims=True)
    width = embedding_duplicates.tried_beam(graph, 0.98)
    a, b, whole = embedding_duplicates.near_pairs(graph, queries, 0.98, width)
    found = np.union1d(a[a == b], whole)  # the latter are compared with every vector
    assert width > embedding_duplicates.BEAM and len(np.intersect1d(found, copied)) >= 0.97 * len(copied)


def test_posteriors_follow_the_accurate_labellers():
    rng = np.random.default_rng(8)
    truth = rng.random(5000) < 0.8
    cast = np.stack([np.where(rng.random(5000) < p, truth, ~truth) * 2 - 1 for p in (0.95, 0.9, 0.9, 0.55)], axis=1)
    patterns, place, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    good = quality.pattern_posteriors(patterns, counts)
    assert ((good[place.ravel()] > 0.5) == truth).mean() > 0.95


def test_short_texts_have_one_shingle():
    ids = WordIds()
    assert [len(shingles(ids.of(t))) for t in (None, "", "...", "One two", "a b c d e f")] == [0, 0, 0, 1, 2]

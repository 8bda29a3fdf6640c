"""Importance resampling against a plain count of every word."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

from apirisk.llm import importance
from apirisk.llm.folded import LETTERS_AND_DIGITS, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {a: a + 32 for a in range(65, 91)}


def runs(text, least, most):
    words = WORD.findall((text or "").translate(FOLD))
    return [" ".join(words[i:i + k]).encode() for k in range(least, most + 1) for i in range(len(words) - k + 1)]


def expected(docs, target, least, most, least_words, percent, buckets):
    hashed = {key: [zlib.crc32(r) % buckets for r in runs(text, least, most)] for key, text in docs}
    wanted = [zlib.crc32(r) % buckets for text in target for r in runs(text, least, most)]
    given = [b for found in hashed.values() for b in found]
    gain = [math.floor(1000 * math.log((wanted.count(b) + 1) * (len(given) + buckets)
                                       / ((given.count(b) + 1) * (len(wanted) + buckets)))) for b in range(buckets)]
    rows = {}
    for key, text in docs:
        found = hashed[key]
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((key for key, text in docs if len(runs(text, 1, 1)) >= least_words), key=lambda k: (-rows[k][2], k))
    for rank, key in enumerate(able[:len(able) * percent // 100], 1):
        rows[key][3] = rank
    return rows


def test_run_hashes_equal_direct_ones():
    texts = ["one Two three", "", None, "é" * 3000 + " ab " + "x" * 70_000 + " c", "a-b_c9"]
    words = split_words([t.encode() if t else None for t in texts], LETTERS_AND_DIGITS)
    for least, most in ((1, 1), (1, 3), (2, 2)):
        hashes, counts = importance.run_hashes(words, least, most)
        each = [runs(t, least, most) for t in texts]
        assert counts.tolist() == [len(x) for x in each]
        assert hashes.tolist() == [zlib.crc32(r) for x in each for r in x]


def test_resample_equals_plain_count(spark):
    docs = [(i, " ".join(f"w{(i * j) % 17}" if j % 3 else "Über" for j in range(i % 40))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "... !"), (203, "W1 w1 " * 3000)]
    target = ["w1 w2 w3 über", "w2 W2", None]
    given = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for words in ((1, 1), (1, 2)):
        found = importance.resample(given, wanted, percent=25, words=words, least_words=10, buckets=50)
        assert {r[0]: list(r[1:]) for r in found.collect()} == expected(docs, target, *words, 10, 25, 50)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).collect() == []


def test_repeated_and_null_keys(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    found = importance.resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert len({r["score"] for r in found if r["doc_id"] == 1}) == 1

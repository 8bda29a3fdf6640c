"""The corpus pipeline on a small folder with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = {"en": "the ing er and th wh", "de": "ung sch ich ein keit der", "es": "ción los que mente ado ar"}


def prose(lang: str, seed: int, n: int = 90) -> str:
    rng = random.Random(f"{lang}{seed}")
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(n))


def test_rows_with_clashing_columns_and_without_ids(spark, tmp_path):
    item = prose("en", 999, 40)
    texts = [(i, prose(lang, i), lang) for i, lang in enumerate(["en", "de", "es"] * 60)]
    texts += [(None, texts[0][1], "en"), (None, prose("en", 500), "en"), (3, texts[3][1], "de"),  # copies, and no id
              (900, f"{prose('en', 901)} {item}", "en"), (901, None, None), (902, "", None), (903, "12 34 !!", "en")]
    rows = [(i, text, lang, f"s{n % 3}", 0, 0.25, 1.5, "mine", "x") for n, (i, text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                "rate double, lang_pred string, shard string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    found = out.collect()
    assert set(out.columns) == {"doc_id", "text", "lang", "source", "n_chars", "score", "rate", "lang_pred", "shard"}
    assert {(r.score, r.rate, r.lang_pred) for r in found} == {(0.25, 1.5, "mine")}
    assert all(0 <= r.shard < 40 for r in found)
    kept = {r.text for r in found}
    assert not kept & {None, "", "12 34 !!"} and not any(item in text for text in kept)
    assert len(kept) > 100
    for text in kept:  # copies are gone, so a text repeats only as its source's mix asks
        assert len({r.doc_id for r in found if r.text == text}) == 1

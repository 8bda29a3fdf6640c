"""The clause grammar, and learning it from labels. All texts are made up for the test."""

from __future__ import annotations

from apirisk.llm import toxicity


def patterns(text, stems=("grumbl",)):
    found = toxicity.clause_patterns(text, toxicity.WordSymbols(set(stems)))
    return {name: n for name, n in zip(toxicity.PATTERNS, found) if n}


def test_clauses_tell_patterns_apart():
    assert patterns("A grumbler walked by.") == {"insult": 1}
    assert patterns("You grumbler! You GRUMBLE, friend.") == {"aimed insult": 2}
    assert patterns("grumbling is what you do") == {"insult": 1, "aimed insult": 1}
    assert patterns("He is not a grumbler") == {"denied insult": 1}
    assert patterns("She said he was a grumbler") == {"reported insult": 1}
    assert patterns("I will kill you") == {"threat": 1, "aimed threat": 1}
    assert patterns("I never hurt you") == {"denied threat": 1}


def test_marks_end_with_the_clause():
    assert patterns("She said so. A grumbler came, not a friend; grumbler") == {"insult": 2}
    assert patterns("not one two three four five grumbler") == {"insult": 1}


def test_texts_without_words():
    assert patterns(None) == patterns("") == patterns("... 12 !") == {}


def labelled(spark, n=400):
    """Every fourth text holds an invented insult, with endings that differ."""
    rows = []
    for i in range(n):
        words = [f"w{'abcdefghij'[(i * j) % 10]}{'klmnopqrst'[(i + j) % 10]}x" for j in range(1, 40)]
        if i % 4 == 0:
            words.insert(i % 30, ["zorgat", "zorgend", "blimper"][i // 4 % 3] + "abcdefgh"[i // 12 % 8])
        rows.append((i, " ".join(words), i % 4 == 0))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows], "doc_id long, toxic int")
    return docs, labels


def test_learned_stems_find_unseen_endings(spark):
    docs, labels = labelled(spark)
    model = toxicity.learn(docs, labels)
    assert model.stems == {"zorg", "blimper"}
    new = spark.createDataFrame([(1, "ein zorgoo kam"), (2, "nothing here"), (3, None), (4, ""), (4, "blimperz " * 20_000)],
                                "doc_id long, text string")
    found = toxicity.with_toxicity(new, model, ["doc_id"]).collect()
    assert sorted((r["doc_id"], r["predicted"]) for r in found) == [(1, 1), (2, 0), (3, 0), (4, 0), (4, 1)]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_words_of_copies_are_no_insults():
    """What copies of one toxic text share is explained by the insult in them."""
    holders = {"idler": set(range(50)), "harmless": set(range(20)), "other": set(range(40, 60))}
    assert toxicity.covering_stems(holders, 5) == {"idler", "other"}


def test_without_labels_only_threats_count(spark):
    docs, labels = labelled(spark, 20)
    model = toxicity.learn(docs, labels.filter("false"))
    assert not model.stems
    assert not toxicity.with_toxicity(docs, model, ["doc_id"]).filter("predicted = 1").count()

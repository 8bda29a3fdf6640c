"""The online detector on made-up log lines."""

from __future__ import annotations

import pytest

from apirisk import schemas
from apirisk.session import fresh_work_path
from apirisk.sources.access_log import validate_access_log
from apirisk.sources.tables_store import read_parts
from apirisk.streaming.online import SCORE_SCHEMA, online_scorer, read_log_stream, score_online


def lines(spark, first, *pages):
    """One line per page, from Seq ``first`` on."""
    rows = [(first + i, f"2026-03-02 10:00:{i % 60:02d}", "ann", "10.0.0.1", page, "GET", "200", "12.5", "browser",
             f"s{(first + i) // 5}", f"r{first + i}") for i, page in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.LOG_TEXT_SCHEMA)


def test_scores_follow_lasting_changes_and_survive_replays(spark):
    """A new kind of page stands out at first and less with every batch that is full of it."""
    scores, models = (fresh_work_path(spark, "test", n) for n in ("scores", "models"))
    run = online_scorer(scores, models)
    batches = [lines(spark, 0, *["/shop"] * 50), lines(spark, 100, *["/shop"] * 9, "/new")]
    batches += [lines(spark, n, *["/new"] * 60, "/shop").union(lines(spark, 109, "/new")) for n in (200, 300, 400)]
    for number, batch in enumerate(batches):
        run(batch, number)
    read = lambda: {r.Seq: (r.v, r.anomaly_score) for r in read_parts(spark, scores, SCORE_SCHEMA).collect()}
    found = read()
    assert len(found) == 50 + 10 + 3 * 61 == read_parts(spark, scores, SCORE_SCHEMA).count()  # 109 counts once
    assert all((score is None) == (batch == 0) for batch, score in found.values())
    assert all(0 <= score <= 1 for batch, score in found.values() if batch)
    assert found[109][1] > found[100][1]
    assert found[200][1] > found[300][1] > found[400][1]
    run(batches[1], 1)
    run(lines(spark, 900, "/late"), 4)
    assert read() == found


def test_a_restarted_stream_equals_one_that_ran_through(spark):
    parts = [lines(spark, 0, *["/a"] * 20), lines(spark, 50, *["/a", "/b"] * 5), lines(spark, 80, "/b", "/c")]
    results = []
    for stops in (True, False):
        landing, scores, models, state = (fresh_work_path(spark, "test", n) for n in "lsmc")
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(landing)
            if stops or part is parts[-1]:
                found = score_online(read_log_stream(spark, landing), scores, models, state)
        results.append([(r.Seq, r.batch, r.anomaly_score) for r in found.orderBy("Seq").collect()])
    assert results[0] == [(seq, batch, pytest.approx(score) if batch else None) for seq, batch, score in results[1]]

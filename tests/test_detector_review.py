"""Drift, explanations, thresholds and the session model on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from apirisk.operators import distribution, session_model
from apirisk.operators.takeover import takeover_suspects

INPUTS = ["a", "b"]


def frame(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "Seq long, a double, b int")


def plain_drift(x, y):
    return max(abs(np.mean(x <= v) - np.mean(y <= v)) for v in np.concatenate((x, y)))


def test_drift_equals_plain_comparison(spark):
    rng = np.random.default_rng(1)
    one = [(float(v), int(w)) for v, w in zip(rng.integers(0, 9, 200), rng.integers(5, 9, 200))]
    two = [(float(v), int(w)) for v, w in zip(rng.integers(3, 14, 77), rng.integers(9, 12, 77))] + [(float("nan"), 9), (None, 9)]
    found = distribution.drift(frame(spark, one), frame(spark, two), INPUTS).orderBy("position").collect()
    back = distribution.drift(frame(spark, two), frame(spark, one), INPUTS).orderBy("position").collect()
    x, y = np.array(one), np.nan_to_num(np.array([(0 if a is None else a, b) for a, b in two], float))
    assert [r.feature for r in found] == INPUTS
    for i, r in enumerate(found):
        assert r.drift == pytest.approx(plain_drift(x[:, i], y[:, i])) == back[i].drift
        assert r.fitted_mean == pytest.approx(x[:, i].mean()) and r.new_mean == pytest.approx(y[:, i].mean())
    assert found[1].drift == 1  # the two sides do not overlap
    assert [r.drift for r in distribution.drift(frame(spark, one), frame(spark, one), INPUTS).collect()] == [0, 0]


def test_drift_of_an_empty_side(spark):
    found = distribution.drift(frame(spark, [(1.0, 2)]), frame(spark, []), INPUTS).orderBy("position").collect()
    assert [(r.fitted_mean, r.new_mean, r.drift) for r in found] == [(1, None, None), (2, None, None)]
    none = distribution.drift(frame(spark, []), frame(spark, []), INPUTS).collect()
    assert sorted(r.position for r in none) == [1, 2]


def test_explanations_rank_the_rarest_input_first(spark):
    rows = frame(spark, [(1.0, 5)] * 8 + [(9.0, 5), (None, 7)])
    found = distribution.explained(rows, rows.filter("Seq >= 8"), INPUTS).orderBy("Seq", "rank").collect()
    assert [tuple(r) for r in found] == [
        (8, "a", 9.0, 1.0, 0.1, 1), (8, "b", 5.0, 0.9, 1.0, 2),
        (9, "a", 0.0, 0.1, 1.0, 1), (9, "b", 7.0, 1.0, 0.1, 2)]


def test_failed_logins_count_once_for_a_busy_account(spark):
    """One account under constant attack is cut into slices, and every failure ends in one row at most."""
    rng = np.random.default_rng(5)
    rows = [(i, "root" if i % 5 else f"u{i % 3}", f"10.0.0.{rng.integers(4)}" if i % 17 else None,
             302 if rng.random() < 0.03 else 401) for i in range(3000)]
    log = spark.createDataFrame(rows, "Seq long, Username string, Client_IP string, HTTP_Status int").selectExpr(
        "*", "timestamp_ntz'2026-03-02 00:00:00' + make_dt_interval(0, 0, 0, Seq div 7) AS Timestamp",
        "'/login' AS Endpoint", "'POST' AS HTTP_Method")
    expected, open_runs = {}, {}
    for seq, user, ip, status in rows:
        run, used = open_runs.setdefault(user, ([], set()))
        if status == 401:
            run.append(ip)
            continue
        if run:
            same = sum(x == ip for x in run) if ip else 0
            expected[seq] = (len(run), same, len({x for x in run if x}), None if ip is None else ip not in used)
        run.clear()
        used.add(ip)
    found = {r.Seq: (r.failed_logins, r.failed_from_same_ip, r.failed_ips, r.new_ip) for r in takeover_suspects(log).collect()}
    assert found == expected and len(found) > 50


def sessions(spark, kinds):
    rng = np.random.default_rng(2)
    rows = [(f"s{i}", [float(rng.normal(2.0 if kind else 0.0)), float(rng.normal())], kind) for i, kind in enumerate(kinds)]
    return spark.createDataFrame(rows, "Session_ID string, behaviour array<double>, is_malicious boolean")


def test_labelled_sessions_are_scored_without_their_own_label(spark):
    """Turning one session's label round leaves its probability as it was."""
    kinds = [i % 4 == 0 for i in range(200)] + [None] * 20
    score = lambda rows: {r.Session_ID: r.malicious_probability for r in session_model.with_probability(
        rows, spark.createDataFrame(session_model.fit(rows), session_model.MODEL_SCHEMA)).collect()}
    before = score(sessions(spark, kinds))
    turned = sessions(spark, kinds).selectExpr("Session_ID", "behaviour", "is_malicious != (Session_ID = 's8') AS is_malicious")
    after = score(turned)
    assert after["s8"] == before["s8"] and after != before
    assert all(0 <= p <= 1 for p in before.values())
    right = np.mean([before[f"s{i}"] > before[f"s{j}"] for i in range(0, 200, 4) for j in range(1, 200, 4)])
    assert right > 0.85


def test_no_probability_without_both_kinds(spark):
    for kinds in ([True] * 5, [False, None], [None]):
        rows = sessions(spark, kinds)
        models = spark.createDataFrame(session_model.fit(rows), session_model.MODEL_SCHEMA)
        assert {r.malicious_probability for r in session_model.with_probability(rows, models).collect()} == {None}

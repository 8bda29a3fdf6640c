"""The weekly backtest and the invented log, on the small tables and on made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from apirisk.operators.invented import invent
from apirisk.plans import core, jobs_eval


def by_session(rows):
    sessions = defaultdict(list)
    for r in rows:
        sessions[r.Session_ID].append(r)
    return {s: sorted(rs, key=lambda r: (r.Timestamp is not None, r.Timestamp, r.Seq)) for s, rs in sessions.items()}


def test_invented_log_behaves_like_the_real_one(spark, sf_small):
    log = core.staged_clean_log(spark, sf_small)
    persona = {r.session_id: r.persona for r in core.current_labels(spark, sf_small).collect()}
    real = [r for r in log.collect() if persona.get(r.Session_ID)]
    made = jobs_eval.synthesize_traffic(spark, sf_small)
    assert made.columns == [*log.columns, "persona"] and dict(made.dtypes).items() >= dict(log.dtypes).items()
    rows = made.collect()
    assert sorted(map(str, rows)) == sorted(map(str, jobs_eval.synthesize_traffic(spark, sf_small).collect()))
    for column in ("Seq", "Request_ID"):
        assert len({r[column] for r in rows}) == len(rows)
    for column, shared in (("Username", "anonymous"), ("Client_IP", "unknown"), ("Session_ID", ""), ("Request_ID", "")):
        assert {r[column] for r in rows} & {r[column] for r in log.select(column).collect()} <= {shared, None}
    times = [r.Timestamp for r in real if r.Timestamp]
    assert min(times) <= min(r.Timestamp for r in rows) and max(r.Timestamp for r in rows) <= max(times)

    def traits(found, persona_of):
        kinds = defaultdict(list)
        for session in by_session(found).values():
            kinds[persona_of(session[0])].append(session)
        gaps = {k: [(b.Timestamp - a.Timestamp).total_seconds() for s in v for a, b in zip(s, s[1:]) if a.Timestamp]
                for k, v in kinds.items()}
        return ({k: len(v) for k, v in kinds.items()},
                {k: Counter((r.Endpoint, r.HTTP_Method, r.HTTP_Status) for s in v for r in s) for k, v in kinds.items()},
                {k: median(g) for k, g in gaps.items()})

    sessions, pages, gaps = traits(real, lambda r: persona[r.Session_ID])
    sessions_made, pages_made, gaps_made = traits(rows, lambda r: r.persona)
    assert sessions == sessions_made and pages == pages_made
    assert all(abs(gaps[k] - gaps_made[k]) <= 3 for k in gaps if sessions[k] >= 20)
    # Login bursts are alike; longer walks over several pages must not come back whole.
    paths = {path for s in by_session(real).values() if len(set(path := tuple(r.Endpoint for r in s))) > 4}
    assert len(paths) > 5
    assert not paths & {tuple(r.Endpoint for r in s) for s in by_session(rows).values()}


def test_nothing_reviewed_gives_nothing_invented(spark, sf_small):
    log, labels = core.clean_log(spark, sf_small), core.current_labels(spark, sf_small)
    assert invent(log, labels.limit(0)).collect() == [] == invent(log.limit(0), labels).collect()


@pytest.fixture(scope="module")
def weeks(spark, sf_small):
    return sorted(jobs_eval.backtest_detector(spark, sf_small).collect())


def test_backtest_counts_add_up(spark, sf_small, weeks):
    log = core.clean_log(spark, sf_small).filter("Timestamp IS NOT NULL")
    labels = core.current_labels(spark, sf_small)
    start = log.agg(F.to_date(F.min("Timestamp"))).first()[0]
    sizes, known = Counter(), Counter()
    reviewed = {r.session_id: r.is_malicious for r in labels.collect()}
    for r in log.collect():
        week = (r.Timestamp.date() - start).days // 7
        sizes[week] += 1
        known[week, reviewed.get(r.Session_ID)] += 1
    assert [(r.week_start - start).days for r in weeks] == [7 * w for w in sorted(sizes) if sizes[w - 1] > 1]
    for r in weeks:
        week = (r.week_start - start).days // 7
        assert (r.fitted_rows, r.scored_rows) == (sizes[week - 1], sizes[week])
        assert (r.tp + r.fn, r.fp + r.tn) == (known[week, True], known[week, False])
        assert 0 < r.flagged <= r.scored_rows and r.tp + r.fp <= r.flagged


def test_backtest_never_looks_ahead(spark, sf_small, weeks):
    log, labels = core.clean_log(spark, sf_small), core.current_labels(spark, sf_small)
    before = log.filter(F.col("Timestamp") < F.lit(str(weeks[1].week_start)).cast("timestamp_ntz"))
    assert jobs_eval.backtest(before, labels).collect() == weeks[:1]
    assert [r.flagged for r in jobs_eval.backtest(before, labels.limit(0)).collect()] == [weeks[0].flagged]
    assert jobs_eval.backtest(log.limit(0), labels).collect() == []

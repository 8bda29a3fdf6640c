"""Timer-driven clients on made-up traffic with planted timers."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from apirisk.operators.timers import timer_driven_clients

START = datetime(2026, 3, 2)


def beats(rng, period, moments, jitter=0.0, missed=0.0):
    """Whole seconds near a timer's moments; the first and last are never missed."""
    here = rng.random(moments) >= missed
    here[[0, -1]] = True
    times = 5_000 + period * np.arange(moments) + rng.uniform(-jitter, jitter, moments) * period
    return np.rint(times[here]).astype(int).tolist()


def meets_definition(row, times):
    moments = [row.first_moment + timedelta(seconds=row.period_seconds * i) for i in range(row.moments)]
    reach = row.period_seconds * 0.05
    kept, on_time = set(), 0
    for t in times:
        when = START + timedelta(seconds=t)
        i = round((when - row.first_moment).total_seconds() / row.period_seconds)
        if 0 <= i < len(moments) and abs((when - moments[i]).total_seconds()) <= reach:
            kept.add(i)
            on_time += 1
    return (60 <= row.period_seconds <= 86_400 and row.moments >= 20 and {0, row.moments - 1} <= kept
            and len(kept) == row.kept_moments >= 0.8 * row.moments
            and on_time == row.on_time_requests >= len(times) * 2 / 3 and row.requests == len(times))


def log_of(spark, clients, later=0):
    rows = [(client, int(t) + later) for client, times in clients.items() for t in times] + [(None, 5), ("timeless", None)]
    return spark.createDataFrame(rows, "Client_IP string, second long").selectExpr(
        "Client_IP", "timestampadd(SECOND, second, timestamp_ntz'2026-03-02 00:00:00') AS Timestamp")


def test_planted_timers_are_found_and_people_are_not(spark):
    rng = np.random.default_rng(11)
    timers = {"minute": (60, 30_000), "strict hour": (3600, 400), "daily": (86_400, 27), "fewest": (300, 20)}
    clients = {name: beats(rng, *timer) for name, timer in timers.items()}
    for n in range(60):
        period = float(np.exp(rng.uniform(np.log(61), np.log(80_000))))
        moments = int(rng.integers(22, max(23, min(2_000, 2_400_000 // period))))
        times = beats(rng, period, moments, jitter=0.035, missed=0.12)
        timers[f"t{n}"] = (period, moments)
        clients[f"t{n}"] = times + rng.integers(0, 2_400_000, len(times) // 4).tolist()
    people = {f"p{n}": np.cumsum(rng.exponential(3_000, 40 + 20 * n)).astype(int).tolist() for n in range(30)}
    people |= {"19 beats": beats(rng, 300, 19), "busy": rng.integers(0, 2_400_000, 60_000).tolist(), "once": [7] * 500}
    found = {r.Client_IP: r for r in timer_driven_clients(log_of(spark, clients | people)).collect()}
    assert all(meets_definition(row, (clients | people)[name]) for name, row in found.items())
    assert len(found.keys() & clients.keys()) >= 0.95 * len(clients)
    assert not found.keys() & people.keys()
    for name in ("minute", "strict hour", "daily", "fewest"):
        assert abs(found[name].period_seconds / timers[name][0] - 1) < 0.01
    moved = {r.Client_IP: r for r in timer_driven_clients(log_of(spark, clients | people, later=12_345)).collect()}
    assert {c: r.asDict() | {"first_moment": r.first_moment + timedelta(seconds=12_345)} for c, r in found.items()} == {
        c: r.asDict() for c, r in moved.items()}


def test_no_requests_no_timers(spark):
    assert timer_driven_clients(log_of(spark, {}).limit(0)).collect() == []

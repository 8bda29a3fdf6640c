"""Click paths and volume shifts against plain versions on made-up traffic."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from apirisk.operators.click_paths import unusual_paths
from apirisk.operators.volume_shifts import period_starts, steady_periods


def test_click_paths_equal_a_plain_count(spark):
    rng = np.random.default_rng(4)
    pages = ["/", "/item/7", "/item/42", "/cart", "/Cart", None]
    rows = [(i, f"s{rng.integers(40) if i % 3 else 0}", pages[rng.choice(6, p=[.4, .2, .2, .1, .05, .05])], int(rng.integers(500)))
            for i in range(1500)] + [(2000, "probe", "/", 1), (2001, "probe", "/.env", 1), (2002, "alone", "/", 1), (2003, None, "/", 1)]
    log = spark.createDataFrame(rows, "Seq long, Session_ID string, Endpoint string, second int").selectExpr(
        "*", "timestamp_ntz'2026-03-02 00:00:00' + make_dt_interval(0, 0, 0, second) AS Timestamp")
    paths = {}
    for _, seq, session, page in sorted((t, i, s or "", p or "") for i, s, p, t in rows):
        if session and page:
            paths.setdefault(session, []).append(re.sub("[0-9]+", "0", page))
    steps = {s: list(zip(p, p[1:])) for s, p in paths.items() if len(p) > 1}
    takers = Counter(step for taken in steps.values() for step in set(taken))
    found = {r.Session_ID: r for r in unusual_paths(log).collect()}
    assert found.keys() == steps.keys()
    for session, taken in steps.items():
        shares = [takers[step] / len(steps) for step in taken]
        row, rarest = found[session], int(np.argmin(shares))
        assert row.steps == len(taken) and (row.rarest_from, row.rarest_to) == taken[rarest]
        assert row.rarest_share == shares[rarest] and row.unusualness == pytest.approx(-np.mean(np.log(shares)))
    assert max(found.values(), key=lambda r: r.unusualness).Session_ID == "probe"


def plain_starts(counts):
    """Try every split."""
    days = len(counts)
    extra = np.var(counts, ddof=1) * math.log(days)
    splits = [(0, *c) for n in range(days // 7) for c in combinations(range(7, days - 6), n)
              if all(b - a >= 7 for a, b in zip((0, *c), (*c, days)))] or [(0,)]
    costs = [sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() for a, b in zip(s, (*s[1:], days))) + extra * (len(s) - 1)
             for s in splits]
    return list(min((len(s), s) for s, c in zip(splits, costs) if c <= min(costs) * (1 + 1e-9) + 1e-12)[1])


@pytest.mark.parametrize("days", [2, 7, 13, 14, 29])
def test_splits_equal_the_best_of_all(days):
    rng = np.random.default_rng(days)
    counts = rng.poisson(5, (40, days)).astype(float)
    counts[10:20, days // 2:] += 20
    counts[20:30, days // 3:2 * days // 3] *= 6
    counts[30:35] = 3
    counts[35:, ::2] = 0
    assert period_starts(counts) == [plain_starts(row) for row in counts]


def test_planted_shift_is_found_on_its_day(spark):
    """One user triples after twelve days, one has a single wild day, one comes once."""
    volume = {"moved": [4] * 12 + [12] * 16, "burst": [5] * 9 + [90] + [5] * 18, "once": [0] * 27 + [1]}
    rows = [(user, day) for user, counts in volume.items() for day, n in enumerate(counts) for _ in range(n)] + [(None, 50)]
    log = spark.createDataFrame(rows, "Username string, day int").selectExpr(
        "Username", "timestamp_ntz'2026-03-02 10:00:00' + make_dt_interval(day) AS Timestamp")
    found = [tuple(map(str, r)) for r in steady_periods(log).orderBy("Username", "period").collect()]
    assert found == [("burst", "1", "2026-03-02", "2026-03-29", "225", str(225 / 28)),
                     ("moved", "1", "2026-03-02", "2026-03-13", "48", "4.0"),
                     ("moved", "2", "2026-03-14", "2026-03-29", "192", "12.0"),
                     ("once", "1", "2026-03-02", "2026-03-29", "1", str(1 / 28))]
    assert steady_periods(log.limit(0)).collect() == [] == unusual_paths(
        log.limit(0).selectExpr("*", "1L AS Seq", "'s' AS Session_ID", "'/' AS Endpoint")).collect()

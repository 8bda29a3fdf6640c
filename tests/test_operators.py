"""Balanced ordering, sketches, linked accounts, merges and exchange formats,
checked against brute-force versions on small inputs built here."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from apirisk import schemas
from apirisk.operators import graph, ordered, sketches, temporal
from apirisk.plans import core, jobs_gateway, jobs_log
from apirisk.sources.tables_store import read_current, upsert_latest


def _hot_log(spark, n=400):
    """One user holds most rows (a hot key), plus a few small users."""
    rng = np.random.default_rng(5)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        user = "hot" if i % 5 else f"u{i % 7}"
        ts = base + dt.timedelta(seconds=int(rng.integers(0, 86400 * 3)))
        rows.append((i, ts, user, f"/p{int(rng.integers(0, 30))}", float(rng.integers(1, 500))))
    return spark.createDataFrame(rows, "Seq long, Timestamp timestamp_ntz, Username string, "
                                       "Endpoint string, Response_Time_ms double")


def test_gaps_and_sessions_match_pandas(spark):
    log = _hot_log(spark)
    pdf = log.toPandas().sort_values(["Username", "Timestamp", "Seq"])
    pdf["prev"] = pdf.groupby("Username")["Timestamp"].shift()
    want = {r.Seq: (None if pd.isna(r.prev) else int((r.Timestamp - r.prev).total_seconds()))
            for r in pdf.itertuples()}
    got = {r.Seq: r.gap_seconds for r in temporal.inter_request_gaps(log).collect()}
    assert got == want
    pdf["start"] = pdf["prev"].isna() | ((pdf["Timestamp"] - pdf["prev"]).dt.total_seconds() > 1800)
    pdf["idx"] = pdf.groupby("Username")["start"].cumsum()
    want_s = pdf.groupby(["Username", "idx"]).size().to_dict()
    got_s = {(r.Username, r.session_index): r.requests
             for r in temporal.inactivity_sessions(log).collect()}
    assert got_s == want_s


def test_grouped_percentiles_match_numpy(spark):
    log = _hot_log(spark, 600)
    got = {r.Username: (r.p50, r.p95) for r in ordered.grouped_exact_percentiles(
        log, ["Username"], "Response_Time_ms", [0.5, 0.95], "Seq").collect()}
    pdf = log.toPandas()
    for user, g in pdf.groupby("Username"):
        v = g["Response_Time_ms"].to_numpy()
        assert math.isclose(got[user][0], float(np.quantile(v, 0.5)), abs_tol=1e-9)
        assert math.isclose(got[user][1], float(np.quantile(v, 0.95)), abs_tol=1e-9)


def test_sketch_error_bounds(spark, sf_mid):
    log = core.clean_log(spark, sf_mid).cache()
    exact_u = {r.Username: r.n for r in log.filter(F.col("Username").isNotNull()).groupBy("Username")
               .agg(F.countDistinct("Endpoint").alias("n")).collect()}
    for r in sketches.approx_distinct_per_key(log, "Username", "Endpoint", "est").collect():
        assert abs(r.est - exact_u[r.Username]) <= max(2, 0.05 * exact_u[r.Username])
    vals = sorted(r[0] for r in log.select("Response_Time_ms").dropna().collect())
    n = len(vals)
    for r in sketches.approx_latency_percentiles(log).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value_ms]
        assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)
    counts = log.groupBy("Client_IP").count().toPandas()
    total = log.count()
    hh = {r.Client_IP for r in sketches.heavy_hitter_clients(log).collect()}
    must = set(counts[(counts["count"] >= 0.01 * total) & counts["Client_IP"].notna()]["Client_IP"])
    assert must <= hh
    log.unpersist()


def test_linked_accounts_match_union_find(spark):
    # Made-up accounts: chains through sessions and small addresses, and a NAT.
    rows = []
    seq = 0
    for i in range(6):
        rows.append((seq, f"a{i}", f"s{i}", f"10.0.0.{i}")); seq += 1
        rows.append((seq, f"a{i + 1}", f"s{i}", f"10.1.0.{i}")); seq += 1
    for i in range(15):
        rows.append((seq, f"n{i}", f"t{i}", "203.0.113.7")); seq += 1
    rows.append((seq, "anonymous", "s0", "10.9.9.9")); seq += 1
    rows.append((seq, "b1", None, "10.2.0.1")); seq += 1
    rows.append((seq, "b2", None, "10.2.0.1")); seq += 1
    log = spark.createDataFrame(rows, "Seq long, Username string, Session_ID string, Client_IP string")
    got = {r.Username: (r.cluster_id, r.cluster_size) for r in graph.linked_accounts(log).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    pdf = pd.DataFrame(rows, columns=["Seq", "Username", "Session_ID", "Client_IP"])
    acc = pdf[pdf.Username != "anonymous"]
    small = acc.groupby("Client_IP")["Username"].nunique()
    for key, col in (("Session_ID", None), ("Client_IP", small[small <= 10].index)):
        for value, g in acc.dropna(subset=[key]).groupby(key):
            if col is not None and value not in col:
                continue
            names = sorted(set(g.Username))
            for other in names[1:]:
                parent[find(other)] = find(names[0])
    clusters = {}
    for u in set(acc.Username):
        clusters.setdefault(find(u), []).append(u)
    want = {u: (min(m), len(m)) for m in clusters.values() for u in m}
    assert got == want


def test_upsert_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="upsert-", dir=os.environ.get("TMPDIR", "/tmp"))
    from apirisk.operators.verdicts import latest_verdicts, verdict_rank
    rows = [("r1", "m1", dt.datetime(2026, 3, 1), 0.4, 1), ("r1", "m2", dt.datetime(2026, 3, 2), 0.9, -1),
            ("r2", "m1", dt.datetime(2026, 3, 1), 0.1, 1)]
    batch = spark.createDataFrame(rows, schemas.VERDICT_SCHEMA)
    v = latest_verdicts(batch, with_count=False)
    first = sorted(map(tuple, upsert_latest(v, root, ["request_id"], verdict_rank).collect()))
    second = sorted(map(tuple, upsert_latest(v, root, ["request_id"], verdict_rank).collect()))
    older = spark.createDataFrame([("r1", "m0", dt.datetime(2026, 2, 1), 0.0, 1)], schemas.VERDICT_SCHEMA)
    third = sorted(map(tuple, upsert_latest(older, root, ["request_id"], verdict_rank).collect()))
    assert first == second == third
    assert sorted(map(tuple, read_current(spark, root).collect())) == first


def test_access_log_upsert_rerun_changes_nothing(spark, sf_small):
    a = sorted(map(tuple, jobs_gateway.upsert_access_log(spark, sf_small).collect()))
    b = sorted(map(tuple, jobs_gateway.upsert_access_log(spark, sf_small).collect()))
    assert a == b
    ids = [r[10] for r in a]
    assert len(ids) == len(set(ids))


def test_describe_matches_pandas(spark, sf_small):
    got = {r.feature: r for r in jobs_log.describe_features(spark, sf_small).collect()}
    feats = core.features(core.clean_log(spark, sf_small)).select(*schemas.ENTITY_FEATURES).toPandas()
    desc = feats.astype("float64").describe()
    for f in schemas.ENTITY_FEATURES:
        r = got[f]
        assert r["count"] == int(desc.loc["count", f])
        for stat, col in (("mean", "mean"), ("std", "std"), ("min", "min"), ("25%", "p25"),
                          ("50%", "p50"), ("75%", "p75"), ("max", "max")):
            assert math.isclose(getattr(r, col), float(desc.loc[stat, f]), rel_tol=1e-9, abs_tol=1e-9)


def test_batch_state_snapshots_equal_full_merge(spark, tmp_path):
    from apirisk.streaming.state import BatchState
    state = BatchState(str(tmp_path / "state"), "counts",
                       lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), compact_every=2)
    all_rows = []
    for b in range(7):
        rows = [(f"k{(b + i) % 3}", b + i) for i in range(3)]
        all_rows += rows
        part = spark.createDataFrame(rows, "k string, n long")
        state.write(part, b)
        state.write(part, b)  # a replayed batch rewrites the same content
        got = {r.k: r.n for r in state.upto(spark, b).collect()}
        want = {}
        for k, n in all_rows:
            want[k] = want.get(k, 0) + n
        assert got == want, b
    early = {r.k: r.n for r in state.upto(spark, 2).collect()}
    want_early = {}
    for k, n in all_rows[:9]:
        want_early[k] = want_early.get(k, 0) + n
    assert early == want_early


def test_linked_accounts_on_the_log_match_union_find(spark, sf_mid):
    from apirisk.plans import jobs_time
    got = {r.Username: (r.cluster_id, r.cluster_size)
           for r in jobs_time.linked_accounts_by_ip(spark, sf_mid).collect()}
    pdf = core.clean_log(spark, sf_mid).select("Username", "Session_ID", "Client_IP").toPandas()
    acc = pdf[pdf.Username.notna() & (pdf.Username != "anonymous")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x
    small = acc.dropna(subset=["Client_IP"]).groupby("Client_IP")["Username"].nunique()
    small = set(small[small <= 10].index)
    for key in ("Session_ID", "Client_IP"):
        for value, g in acc.dropna(subset=[key]).groupby(key):
            if key == "Client_IP" and value not in small:
                continue
            names = sorted(set(g.Username))
            for other in names[1:]:
                a, b = find(other), find(names[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    clusters = {}
    for u in set(acc.Username):
        clusters.setdefault(find(u), []).append(u)
    want = {u: (min(m), len(m)) for m in clusters.values() for u in m}
    assert got == want


def test_dashboard_sections_equal_the_reports(spark, sf_small):
    import json
    from apirisk.plans import jobs_risk
    dash = jobs_risk.dashboard_report(spark, sf_small).collect()
    sections = {}
    for r in dash:
        sections.setdefault(r.section, []).append(json.loads(r.payload))
    assert set(sections) == {"kpis", "risky_users", "categories_present", "category_distribution",
                             "top_risky_users", "suspicious_endpoints", "anomaly_timeline", "activity"}
    kpi = jobs_risk.risk_kpis(spark, sf_small).first().asDict()
    assert sections["kpis"] == [kpi]
    assert len(sections["activity"]) == jobs_risk.score_risk(spark, sf_small).count()

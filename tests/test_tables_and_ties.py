"""Exact percentiles with ties, long account chains, merged tables and exchange files."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from apirisk.operators import sketches, verdicts
from apirisk.operators.components import least_member
from apirisk.operators.entity import mean_exact
from apirisk.operators.graph import connected_accounts
from apirisk.operators.quantiles import exact_percentiles
from apirisk.sources.tables_store import merge_rows, write_table


@pytest.mark.parametrize("equal_from", [0, 3_000, 9_000])
def test_percentiles_with_mostly_equal_values(spark, equal_from):
    values = np.concatenate((np.arange(equal_from, dtype=float), np.full(12_000 - equal_from, 5_000.25)))
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.9, 0.95, 1.0]
    found, n = exact_percentiles(df, "v", qs, limit=50)
    assert n == len(values)
    assert [found[q] for q in qs] == pytest.approx([float(np.quantile(values, q)) for q in qs])


def test_chain_of_accounts_is_one_cluster(spark):
    names = [f"u{i:03d}" for i in range(200)]
    members = [(n, f"s{i + k}") for i, n in enumerate(names) for k in (0, 1)]
    accounts = spark.createDataFrame([(n,) for n in [*names, "alone"]], "account string")
    out = {r.account: r.label for r in connected_accounts(
        accounts, spark.createDataFrame(members, "account string, grp string")).collect()}
    assert out == {**dict.fromkeys(names, "u000"), "alone": "alone"}


def test_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (260, 2))]
    label = list(range(300))
    for a, b in pairs:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    out = least_member(spark.createDataFrame([*pairs, (None, 1)], "a long, b long")).collect()
    assert {r.id: r.component_id for r in out} == {i: label[i] for p in pairs for i in p if p[0] != p[1]}


def test_mean_of_very_long_numbers(spark):
    rows = [("a", 1.25), ("a", 1e24), ("b", 0.1), ("b", 0.2), ("c", None)]
    out = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(mean_exact("v")).collect())
    assert out["a"] == pytest.approx(5e23) and out["b"] == pytest.approx(0.15) and out["c"] is None


def test_tied_labels_in_two_merges_equal_one(spark, tmp_path):
    when = dt.datetime(2026, 3, 1)
    rows = [("s", "normal", "analyst", when), ("s", "Explorer ", "analyst", when)]
    schema = "session_id string, persona string, source string, labeled_at timestamp_ntz"
    for row in rows:
        merged = merge_rows(spark.createDataFrame([row], schema), str(tmp_path / "labels"))
    found, = verdicts.current_session_labels(merged).collect()
    assert (found.persona, found.n_labels) == ("explorer", 2)


def test_earlier_result_stays_readable(spark, tmp_path):
    first = write_table(spark.range(3).toDF("x"), str(tmp_path / "t"))
    second = write_table(spark.range(5).toDF("x"), str(tmp_path / "t"))
    assert (first.count(), second.count()) == (3, 5)


def test_approximate_percentiles_of_an_empty_log(spark):
    empty = spark.createDataFrame([], "Response_Time_ms double")
    out = sketches.approx_latency_percentiles(empty).select("q", "value_ms", F.col("n")).collect()
    assert [(r.q, r.value_ms, r.n) for r in out] == [(q, None, 0) for q in sketches.QUANTILES]

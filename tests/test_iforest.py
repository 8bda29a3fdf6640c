"""Isolation Forest laws: planted outliers, ties, partitioning and the 5% cap."""

from __future__ import annotations

import math

import numpy as np
from apirisk.operators.quantiles import exact_percentiles


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    vals = [float(x) for x in rng.normal(100, 30, 5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got, n = exact_percentiles(df, "x", [0.25, 0.9, 0.95])
    assert n == 5000
    for q in (0.25, 0.9, 0.95):
        assert abs(got[q] - float(np.quantile(vals, q))) < 1e-9


def test_exact_percentiles_banded_path(spark, monkeypatch):
    from apirisk.operators import quantiles
    monkeypatch.setattr(quantiles, "BAND_LIMIT", 500)
    vals = [float((i * 7919) % 10007) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    got, _ = exact_percentiles(df, "x", [0.5, 0.95])
    for q in (0.5, 0.95):
        assert abs(got[q] - float(np.quantile(vals, q))) < 1e-9

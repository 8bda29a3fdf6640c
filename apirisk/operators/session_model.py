"""A learned probability that a session is malicious, from how the session behaves.

Every session becomes a row of behaviour figures. A logistic model over them and
their squares is fitted to reviewed sessions. To judge these fairly, they are
dealt into folds by a hash of their id, and each is scored by a model that saw
only the other folds. All other sessions are scored by a model of all of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apirisk.functions.rules import is_sensitive_endpoint
from apirisk.operators.temporal import is_failed_login

FOLDS = 5
SAMPLE = 20_000
MODEL_SCHEMA = "fold int, weights array<double>"


def session_behaviour(log: DataFrame) -> DataFrame:
    """(Session_ID, requests, behaviour): one row per session; the figures are counts and shares of its requests."""
    seconds = F.timestamp_diff("SECOND", F.min("Timestamp"), F.max("Timestamp"))
    share = lambda condition: F.count_if(condition) / F.count(F.lit(1))
    status, count = F.col("HTTP_Status"), F.count(F.lit(1))
    figures = [
        F.log1p(count), F.log1p(F.coalesce(seconds, F.lit(0))), F.log1p(60 * count / (F.coalesce(seconds, F.lit(0)) + 30)),
        F.log1p(F.count_if(is_failed_login())), share(is_failed_login()),
        F.log1p(F.count_if(is_sensitive_endpoint(F.col("Endpoint")))), share(is_sensitive_endpoint(F.col("Endpoint"))),
        share(status == 404), share(status.isin(401, 403)), share(status >= 500), share(F.col("HTTP_Method") == "POST"),
        F.log1p(F.approx_count_distinct("Endpoint")), F.approx_count_distinct("Endpoint") / count,
        F.log1p(F.approx_count_distinct("Username")), share(F.col("Username") == "anonymous"),
        F.log1p(F.coalesce(F.avg("Response_Time_ms"), F.lit(0.0)))]
    return (log.filter(F.col("Session_ID").isNotNull()).groupBy("Session_ID")
            .agg(count.alias("requests"), F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in figures]).alias("behaviour")))


def fold_of(session: Column, folds: int = FOLDS) -> Column:
    return F.pmod(F.xxhash64(session), F.lit(folds)).cast("int")


def design(behaviour: np.ndarray) -> np.ndarray:
    """A constant, the figures and their squares."""
    return np.column_stack((np.ones(len(behaviour)), behaviour, behaviour**2))


def fit_weights(behaviour: np.ndarray, malicious: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Weights for :func:`design`, by Newton steps on the ridge-penalised likelihood."""
    x = design(behaviour)
    middle, spread = x.mean(axis=0), x.std(axis=0)
    middle[0], spread[spread < 1e-9] = 0.0, 1.0
    z, weights = (x - middle) / spread, np.zeros(x.shape[1])
    hold = np.full(x.shape[1], ridge)
    hold[0] = 1e-3
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = z.T @ (guess - malicious) + hold * weights
        bend = (z * (guess * (1 - guess))[:, None]).T @ z + np.diag(hold)
        weights -= np.clip(np.linalg.solve(bend, slope), -3, 3)
    plain = weights / spread
    plain[0] -= (plain * middle).sum()
    return plain


def fit(sessions: DataFrame, sample: int = SAMPLE, folds: int = FOLDS) -> list[tuple[int, list[float]]]:
    """(fold, weights) of every model; fold -1 is the one for sessions without a label.

    ``sessions`` has Session_ID, behaviour and is_malicious. At most ``sample``
    labelled ones of each kind are learned from, drawn by a hash of their id. Empty
    if the labelled sessions are not of both kinds.
    """
    draw = F.xxhash64("Session_ID", F.lit(11))
    kinds = [sessions.filter(F.col("is_malicious") == kind).orderBy(draw, "Session_ID").limit(sample) for kind in (True, False)]
    rows = [kind.select("Session_ID", fold_of(F.col("Session_ID"), folds), "behaviour").collect() for kind in kinds]
    if not all(rows):
        return []
    # Sorted, so that sums, and with them the weights, are the same in every run.
    ordered = sorted((s, fold, x, y) for y, kind in zip((1.0, 0.0), rows) for s, fold, x in kind)
    fold, x, y = (np.array([r[i] for r in ordered]) for i in (1, 2, 3))
    return [(k, fit_weights(x[fold != k], y[fold != k]).tolist() if (fold != k).any() else [0.0] * (1 + 2 * x.shape[1]))
            for k in range(-1, folds)]


def with_probability(sessions: DataFrame, models: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``malicious_probability``; labelled sessions are scored by the model of their own fold."""
    fold = F.when(F.col("is_malicious").isNotNull(), fold_of(F.col("Session_ID"), folds)).otherwise(-1)
    terms = F.concat(F.array(F.lit(1.0)), "behaviour", F.transform("behaviour", lambda x: x * x))
    total = F.aggregate(F.zip_with(terms, "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    scored = sessions.withColumn("fold", fold).join(F.broadcast(models), "fold", "left")  # one row per fold
    return scored.withColumn("malicious_probability", 1 / (1 + F.exp(-total))).drop("fold", "weights")

"""Exact percentiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of the column in one
task. Here the ranks that a linearly interpolated percentile needs are located
by narrowing a value band: each pass asks ``percentile_approx`` for a bracket
around every target rank inside the current band and counts exactly how many
values fall below, on and between its bounds. A rank that falls on a bound is
answered at once, so ties never have to be read. Once a band holds at most ``BAND_LIMIT``
values, a bounded top-k (each task keeps at most that many) reads the exact
value. A band shrinks by a factor of about a thousand per pass, so a hundred
billion values need two or three passes over one column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND_LIMIT = 200_000
APPROX_ACCURACY = 10_000


def _pick(band: DataFrame, col: str, offsets: list[int]) -> dict[int, float]:
    """Values at the given 0-based offsets of a sorted band (bounded size)."""
    lo, hi = min(offsets), max(offsets)
    rows = band.orderBy(col).offset(lo).limit(hi - lo + 1).collect()
    return {o: float(rows[o - lo][0]) for o in offsets}


def _kth_values(values: DataFrame, col: str, ranks: list[int], n: int,
                limit: int = BAND_LIMIT) -> dict[int, float]:
    """Exact k-th smallest values (0-based ranks) of a non-null double column."""
    if n <= limit:
        return _pick(values, col, sorted(set(ranks)))
    out: dict[int, float] = {}
    for k in sorted(set(ranks)):
        band, size, t = values, n, k
        while size > limit:
            step = 2.0 / APPROX_ACCURACY
            qa, qb = max(0.0, t / size - step), min(1.0, (t + 1) / size + step)
            a, b = band.agg(F.percentile_approx(col, [qa, qb], APPROX_ACCURACY)).first()[0]
            v = F.col(col)
            under_a, upto_a, under_b, upto_b = band.agg(
                F.count_if(v < a), F.count_if(v <= a), F.count_if(v < b), F.count_if(v <= b)).first()
            if under_a <= t < upto_a or under_b <= t < upto_b:
                out[k] = float(a if t < upto_a else b)  # the rank falls on a bound, however often it occurs
                break
            if t < under_a:
                band, size = band.filter(v < a), under_a
            elif t >= upto_b:
                band, size, t = band.filter(v > b), size - upto_b, t - upto_b
            else:
                band, size, t = band.filter((v > a) & (v < b)), under_b - upto_a, t - upto_a
        else:
            out[k] = _pick(band, col, [t])[t]
    return out


def exact_percentiles(df: DataFrame, col: str, qs: list[float],
                      n: int | None = None, limit: int = BAND_LIMIT) -> tuple[dict[float, float | None], int]:
    """Linearly interpolated percentiles (position q*(n-1)) of the non-null values.

    Returns ({q: value or None}, n). ``n``, the count of non-null values, may
    be passed when already known. Runs a few small jobs; suited to a staged
    input.
    """
    values = df.select(F.col(col).cast("double").alias(col)).filter(F.col(col).isNotNull())
    if n is None:
        n = values.count()
    if n == 0:
        return {q: None for q in qs}, 0
    needed = []
    for q in qs:
        i = math.floor(q * (n - 1))
        needed += [i, min(i + 1, n - 1)]
    kth = _kth_values(values, col, needed, n, limit)
    result = {}
    for q in qs:
        pos = q * (n - 1)
        i = math.floor(pos)
        j = min(i + 1, n - 1)
        frac = pos - i
        v0, v1 = kth[i], kth[j]
        result[q] = v0 + (v1 - v0) * frac if frac else v0
    return result, n

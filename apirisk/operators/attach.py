"""Attaching per-key figures to rows when a few keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk.plans.staging import stage

#: Keys with more rows than this are frequent, so a table has at most one for as many rows.
FREQUENT = 100_000
#: Parts that the rows of a frequent key are dealt into.
SHARES = 200


def attach(rows: DataFrame, figures: DataFrame, key: str, count: str, frequent: int = FREQUENT) -> DataFrame:
    """``rows`` with the columns of ``figures``, null where ``key`` is null or not found.

    ``figures`` has one row per key, and in ``count`` the key's number of rows. An
    ordinary join sends all rows of a key to one task, which for ``anonymous`` is a
    quarter of a log. Here the rows of a frequent key are dealt into shares that each
    meet a copy of the key's figures, and rows without a key are dealt out too.
    """
    figures = stage(figures, "figures")
    names = [c for c in figures.columns if c != key]
    hot = [r[0] for r in figures.filter(F.col(count) > frequent).select(key).collect()]
    shares = F.sequence(F.lit(0), F.when(F.col(count) > frequent, SHARES - 1).otherwise(0))
    right = figures.select(F.col(key).alias("_key"), *names, F.explode(shares).alias("_share"))
    told_apart = [c for c in ("Seq", "Request_ID") if c in rows.columns]
    share = F.pmod(F.xxhash64(F.lit(0), *told_apart), F.lit(SHARES)).cast("int")
    left = (rows.withColumn("_key", F.col(key))
            .withColumn("_share", F.when(F.col(key).isNull() | F.col(key).isin(hot), share).otherwise(0)))
    return left.join(right, ["_key", "_share"], "left").select(*rows.columns, *names)

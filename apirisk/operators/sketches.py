"""Approximate statistics in one pass with bounded memory per task.

These use Spark's mergeable sketches: the Greenwald-Khanna summary behind
``percentile_approx`` and HyperLogLog++ behind ``approx_count_distinct``.
Partial sketches are built per task and merged, so no task holds the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.95, 0.99)
# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_latency_percentiles(log: DataFrame, qs=QUANTILES) -> DataFrame:
    vals = log.select(F.col("Response_Time_ms").alias("v")).filter(F.col("v").isNotNull())
    agg = vals.agg(F.percentile_approx("v", list(qs), QUANTILE_ACCURACY).alias("p"),
                   F.count(F.lit(1)).alias("n"))
    return agg.select(F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                F.coalesce("p", F.array(*[F.lit(None).cast("double") for _ in qs])).alias("v"))).alias("i", "z"), "n") \
        .select(F.col("z.q").alias("q"), F.when(F.col("n") > 0, F.col("z.v")).alias("value_ms"),
                F.col("n"))


def approx_distinct_per_key(log: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return (log.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct(value, DISTINCT_RSD).alias(name)))


def heavy_hitter_clients(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Client addresses with at least ``share`` of all rows.

    Counting per address is an aggregation with partial aggregation in every
    task, so memory per task is bounded by the addresses it sees and the
    counts are exact; the total is a second aggregate of the same scan.
    """
    total = log.agg(F.count(F.lit(1)).alias("_n"))
    per_ip = (log.filter(F.col("Client_IP").isNotNull()).groupBy("Client_IP")
              .agg(F.count(F.lit(1)).alias("requests_est")))
    return (per_ip.crossJoin(F.broadcast(total))
            .filter(F.col("requests_est") >= F.lit(share) * F.col("_n"))
            .select("Client_IP", "requests_est",
                    (F.col("requests_est") / F.col("_n")).alias("share_est")))

"""Ordered per-key computations that stay balanced when one key is huge.

A ``Window.partitionBy(key)`` puts every row of a key in one task; with a
key such as ``anonymous`` holding a quarter of the log that task would hold a
quarter of the data. Instead, rows are range-partitioned on (key, order):
the partitioner samples the sort key, so a hot key is spread over many
partitions of bounded size. Each (partition, key) slice is processed with an
ordinary window, and the value that crosses a slice boundary (the previous
row, or a running total) comes from a small table with one row per slice.
The order must be total (for example end with a unique column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apirisk.plans.staging import stage

PID = "_slice_pid"


def range_sliced(df: DataFrame, keys: list[str], order: list[Column | str],
                 partitions: int | None = None) -> DataFrame:
    """Range-partition on (keys, order) and record each row's partition.

    The result is staged, so the partition assignment is fixed for the
    several passes that read it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(k) for k in keys] + [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = df.repartitionByRange(n, *cols).withColumn(PID, F.spark_partition_id())
    return stage(ranged, "sliced")


def _slice_window(keys: list[str], order: list) -> Window:
    return Window.partitionBy(PID, *keys).orderBy(*order)


def with_previous(sliced: DataFrame, keys: list[str], order: list, cols: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the same key."""
    w = _slice_window(keys, order)
    local = sliced.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols],
                          (F.row_number().over(w) == 1).alias("_first"))
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    last = (sliced.groupBy(PID, *keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_last")))
    wk = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(PID)
    carry = last.select(PID, *keys, F.lag("_last").over(wk).alias("_carry"))
    joined = local.join(carry, [PID, *keys], "left") if keys else local.join(carry, [PID], "left")
    fixed = joined.select(
        *[c for c in sliced.columns],
        *[F.when(F.col("_first"), F.col("_carry." + c)).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in cols])
    return fixed


def with_running_sum(sliced: DataFrame, keys: list[str], order: list, value: Column,
                     name: str) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` in key order."""
    w = _slice_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_v", value).withColumn("_local", F.sum("_v").over(w))
    totals = local.groupBy(PID, *keys).agg(F.sum("_v").alias("_t"))
    wk = ((Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(PID)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(PID, *keys, F.coalesce(F.sum("_t").over(wk), F.lit(0)).alias("_carry"))
    joined = local.join(carry, [PID, *keys], "left")
    return joined.withColumn(name, F.col("_local") + F.col("_carry")).drop("_v", "_local", "_carry")


def grouped_exact_percentiles(df: DataFrame, keys: list[str], value: str,
                              qs: list[float], tie: str) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per key group, exactly.

    Ranks come from a balanced running count, so a dominant group does not
    land in one task. ``tie`` is a unique column that completes the order.
    Returns keys plus ``p<q>`` columns (e.g. p50, p95); null when a group has
    no non-null value.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*keys, value, tie)
    sliced = range_sliced(vals, keys, [value, tie])
    ranked = with_running_sum(sliced, keys, [value, tie], F.lit(1), "_rank")
    counts = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    r = ranked.join(counts, keys) if keys else ranked.crossJoin(counts)
    out = counts
    for q in qs:
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos) + 1
        hi = F.least(lo + 1, F.col("_n"))
        name = f"p{int(round(q * 100))}"
        pick = (r.filter((F.col("_rank") == lo) | (F.col("_rank") == hi))
                .groupBy(*keys)
                .agg(F.max_by(value, F.when(F.col("_rank") == lo, 1).otherwise(0)).alias("_v0"),
                     F.max_by(value, F.when(F.col("_rank") == hi, 1).otherwise(0)).alias("_v1"),
                     F.first("_n").alias("_nn"))
                .select(*keys, (F.col("_v0") + (F.col("_v1") - F.col("_v0"))
                                * (F.lit(q) * (F.col("_nn") - 1)
                                   - F.floor(F.lit(q) * (F.col("_nn") - 1)))).alias(name)))
        out = out.join(pick, keys, "left")
    return out.drop("_n")

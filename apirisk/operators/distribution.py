"""Exact ranks and distances of many columns' distributions at once.

The columns are laid under each other as (position, value) and equal values are
counted before anything is sorted. Running counts over the distinct values then
give, for every value of every column, how many rows lie at or below it, without
sorting a column in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apirisk.operators.ordered import range_sliced, with_running_sum


def stacked(rows: DataFrame, inputs: list[str], keep: list[str]) -> DataFrame:
    """``keep``, position (from 1) and value of every input of every row; null and NaN count as 0."""
    values = F.array(*[F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in inputs])
    return rows.select(*keep, F.posexplode(values).alias("position", "value")).withColumn("position", F.col("position") + 1)


def value_ranks(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """(position, value, at_most, at_least): how many rows have at most, or at least, each value of an input."""
    counts = stacked(rows, inputs, []).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_running_sum(range_sliced(counts, ["position"], ["value"]), ["position"], ["value"], F.col("n"), "at_most")
    total = ranked.groupBy("position").agg(F.sum("n").alias("total"))
    return ranked.join(F.broadcast(total), "position").select(  # one row per input
        "position", "value", "at_most", (F.col("total") - F.col("at_most") + F.col("n")).alias("at_least"), "total")


def explained(rows: DataFrame, flagged: DataFrame, inputs: list[str], key: str = "Seq") -> DataFrame:
    """How unusual each input of the ``flagged`` rows is among all ``rows``.

    One row per flagged row and input; rank 1 is the input with the smallest share
    of rows at or beyond its value, and ties follow the order of ``inputs``.
    """
    found = stacked(flagged, inputs, [key]).join(value_ranks(rows, inputs), ["position", "value"])
    rarity = F.struct(F.least("at_most", "at_least").alias("rows"), "position", "value", "at_most", "at_least", "total")
    ordered = found.groupBy(key).agg(F.sort_array(F.collect_list(rarity)).alias("inputs"))  # one entry per input
    each = ordered.select(key, F.posexplode("inputs").alias("place", "x"))
    share = lambda name: (F.col(f"x.{name}") / F.col("x.total")).alias(f"share_{name}")
    names = F.array(*map(F.lit, inputs))
    return each.select(key, F.element_at(names, F.col("x.position")).alias("feature"), F.col("x.value").alias("value"),
                       share("at_most"), share("at_least"), (F.col("place") + 1).cast("int").alias("rank"))


def drift(fitted: DataFrame, new: DataFrame, inputs: list[str]) -> DataFrame:
    """Means of every input on two sides, and the greatest gap between their cumulative shares.

    Always one row per input, in order. Equal distributions have a drift of 0, and
    ones that do not overlap a drift of 1. Figures of a side without rows are null.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = (stacked(fitted, inputs, []).select("position", "value", one.alias("a"), none.alias("b"))
             .union(stacked(new, inputs, []).select("position", "value", none.alias("a"), one.alias("b"))))
    counts = sides.groupBy("position", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    keys, order = ["position"], ["value"]
    sliced = range_sliced(counts, keys, order)
    running = with_running_sum(with_running_sum(sliced, keys, order, F.col("a"), "below_a"), keys, order, F.col("b"), "below_b")
    totals = sliced.groupBy("position").agg(
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b"),
        F.try_divide(F.sum(F.col("value") * F.col("a")), F.sum("a")).alias("fitted_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("b")), F.sum("b")).alias("new_mean"))

    def share(side: str) -> Column:
        return F.try_divide(F.col(f"below_{side}"), F.col(f"all_{side}"))

    gaps = (running.join(F.broadcast(totals), "position")  # one row per input
            .groupBy("position").agg(F.max(F.abs(share("a") - share("b"))).alias("drift")))
    names = fitted.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, inputs))).alias("position", "feature"))
    return (names.withColumn("position", F.col("position") + 1).join(totals, "position", "left").join(gaps, "position", "left")
            .select("position", "feature", "fitted_mean", "new_mean", "drift"))

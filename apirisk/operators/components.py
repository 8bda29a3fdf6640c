"""Connected components of a link table, by repeated contraction.

In each round every node picks, among itself and its neighbours, the one with
the most links (a hash that changes from round to round breaks ties) and moves
onto it. Links are renamed, repeated links and loops vanish, and the graph
shrinks by a constant factor whatever its shape: a star ends in one round, a
chain of n nodes in about log(n). The loop ends when no link is left; there is
no bound on rounds that could leave a component split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk.plans.staging import stage


def component_roots(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, root): one row per linked node; nodes share a root exactly when connected.

    ``links`` has one row per undirected link between ids of one orderable type;
    repeated rows, loops and nulls in either column are ignored. The root is some
    node of the component, not necessarily the least.
    """
    pairs = (links.select(F.col(a).alias("u"), F.col(b).alias("v"))
             .filter(F.col("u") != F.col("v")))
    edges = stage(pairs.union(pairs.select("v", "u")).distinct(), "links")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        rank = stage(edges.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.col("u").alias("v"),
                             F.struct("n", F.xxhash64("u", F.lit(len(moves))), F.col("u").alias("id"))
                             .alias("rank")), "link_rank")
        around = edges.join(rank, "v").select("u", "rank")
        moved = stage(around.union(rank.select("v", "rank")).groupBy("u")
                      .agg(F.max("rank").getField("id").alias("to")), "link_moves")
        half = edges.join(moved, "u").select(F.col("to").alias("x"), "v")
        edges = stage(half.join(moved.select(F.col("u").alias("v"), F.col("to").alias("y")), "v")
                      .filter(F.col("x") != F.col("y"))
                      .select(F.col("x").alias("u"), F.col("y").alias("v")).distinct(), "links")
        moves.append(moved)
    if not moves:
        return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
    roots = moves[0].select(F.col("u").alias("id"), F.col("to").alias("root"))
    for moved in moves[1:]:
        roots = (roots.join(moved.withColumnRenamed("u", "root"), "root", "left")
                 .select("id", F.coalesce("to", "root").alias("root")))
    return stage(roots, "link_roots")


def least_member(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id): the least id of each linked node's component."""
    roots = component_roots(links, a, b)
    least = stage(roots.groupBy("root").agg(F.min("id").alias("component_id")), "link_least")
    return roots.join(least, "root").select("id", "component_id")

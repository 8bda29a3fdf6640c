"""How unusual the steps are that sessions take through the site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk.operators.ordered import range_sliced, with_previous
from apirisk.plans.staging import stage


def session_steps(log: DataFrame) -> DataFrame:
    """Each session's different steps: how often it takes them, and when first.

    A step is the endpoints of two requests in a row. Numbers in endpoints count
    as one, so ``/item/7`` and ``/item/42`` are the same page. A session of any
    length is spread over many tasks.
    """
    pages = log.filter(F.col("Timestamp").isNotNull() & F.col("Session_ID").isNotNull() & F.col("Endpoint").isNotNull()).select(
        "Session_ID", "Timestamp", "Seq", F.regexp_replace("Endpoint", "[0-9]+", "0").alias("page"))
    order = ["Timestamp", "Seq"]
    moves = with_previous(range_sliced(pages, ["Session_ID"], order), ["Session_ID"], order, ["page"])
    return (moves.filter(F.col("prev_page").isNotNull())
            .groupBy("Session_ID", F.col("prev_page").alias("from"), F.col("page").alias("to"))
            .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*order)).alias("first")))


def unusual_paths(log: DataFrame) -> DataFrame:
    """One row per session with a step: the mean surprise of its steps, and its rarest one.

    The surprise of a step is -ln of the share of sessions that take it. A session
    counts once for a step, so repeating one does not make it look common.
    """
    steps = stage(session_steps(log), "steps")
    sessions = steps.agg(F.count_distinct("Session_ID").alias("sessions"))
    common = (steps.groupBy("from", "to").agg(F.count(F.lit(1)).alias("takers")).crossJoin(F.broadcast(sessions))
              .select("from", "to", (F.col("takers") / F.col("sessions")).alias("share"),
                      F.ln(F.col("sessions") / F.col("takers")).alias("surprise")))
    rarest = F.min_by(F.struct("from", "to", "share"), F.struct("share", "first"))
    return (steps.join(common, ["from", "to"]).groupBy("Session_ID")
            .agg(F.sum("times").alias("steps"),
                 (F.sum(F.col("times") * F.col("surprise")) / F.sum("times")).alias("unusualness"), rarest.alias("rarest"))
            .select("Session_ID", "steps", "unusualness", F.col("rarest.from").alias("rarest_from"),
                    F.col("rarest.to").alias("rarest_to"), F.col("rarest.share").alias("rarest_share")))

"""Detection quality: confusion counts and rates of a prediction against truth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apirisk.operators.ordered import range_sliced, with_running_sum

def confusion(df: DataFrame, truth: Column, predicted: Column,
              by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn, precision, recall and false_positive_rate (null on a zero denominator)."""
    t = F.coalesce(truth, F.lit(False))
    p = F.coalesce(predicted, F.lit(False))
    aggs = [F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"),
            F.count_if(t & ~p).alias("fn"), F.count_if(~t & ~p).alias("tn")]
    counts = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return with_rates(counts, by or [])


def with_rates(counts: DataFrame, by: list[str]) -> DataFrame:
    """``by``, the confusion counts and the rates that follow from them."""
    def rate(num: str, other: str) -> Column:
        return F.try_divide(F.col(num).cast("double"), (F.col(num) + F.col(other)).cast("double"))
    return counts.select(*by, "tp", "fp", "fn", "tn",
                         rate("tp", "fp").alias("precision"),
                         rate("tp", "fn").alias("recall"),
                         rate("fp", "tn").alias("false_positive_rate"))


def detection_quality(log: DataFrame, labels: DataFrame, verdicts: DataFrame,
                      by_version: bool = False) -> DataFrame:
    """Quality of verdicts against the current session labels.

    ``verdicts`` has one row per request (or per request and model_version when
    ``by_version``), with ``anomaly_label``.
    """
    truth = labels.select(F.col("session_id").alias("_sid"), "is_malicious")
    rows = (log.select("Session_ID", "Request_ID")
            .join(truth, F.col("Session_ID") == F.col("_sid"))
            .join(verdicts.select(F.col("request_id").alias("_rid"), "model_version",
                                  "anomaly_label"),
                  F.col("Request_ID") == F.col("_rid")))
    return confusion(rows, F.col("is_malicious"), F.col("anomaly_label") == -1,
                     ["model_version"] if by_version else None)


def threshold_curve(log: DataFrame, labels: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Confusion counts and rates of every alert threshold, per model version.

    A request counts with the latest score that a version gave it, the greatest
    one on a tie. Equal scores are counted together first; running counts from the
    highest score down then cover all thresholds, with a busy version split over
    many tasks.
    """
    scores = (verdicts.filter(F.col("anomaly_score").isNotNull() & ~F.isnan("anomaly_score"))
              .groupBy(F.col("request_id").alias("_rid"), "model_version")
              .agg(F.max(F.struct("scored_at", "anomaly_score")).getField("anomaly_score").alias("threshold")))
    truth = labels.select(F.col("session_id").alias("_sid"), F.coalesce("is_malicious", F.lit(False)).alias("bad"))
    rows = (log.select("Session_ID", "Request_ID").join(truth, F.col("Session_ID") == F.col("_sid"))
            .join(scores, F.col("Request_ID") == F.col("_rid")))
    counts = rows.groupBy("model_version", "threshold").agg(F.count_if("bad").alias("pos"), F.count_if(~F.col("bad")).alias("neg"))
    keys, order = ["model_version"], [F.col("threshold").desc()]
    sliced = range_sliced(counts, keys, order)
    running = with_running_sum(with_running_sum(sliced, keys, order, F.col("pos"), "tp"), keys, order, F.col("neg"), "fp")
    totals = sliced.groupBy("model_version").agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    found = (running.join(totals, "model_version").withColumn("fn", F.col("all_pos") - F.col("tp"))
             .withColumn("tn", F.col("all_neg") - F.col("fp")))
    return with_rates(found, ["model_version", "threshold"])

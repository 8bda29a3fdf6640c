"""Merging stored verdicts and reviewed labels into one current row per key.

Both merges are commutative "pick the best row" aggregations, so they run as a
single ``groupBy`` with partial aggregation and give the same answer however
the input is split into batches or replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT_FIELDS = ["request_id", "model_version", "scored_at", "anomaly_score", "anomaly_label"]
LABEL_FIELDS = ["session_id", "persona", "source", "labeled_at"]


def verdict_rank(prefix: str = "") -> Column:
    """Ordering of verdicts of one request: latest scored_at, then greater
    model_version, then -1 before 1, then greater anomaly_score."""
    def c(name: str) -> Column:
        return F.col(prefix + name)
    return F.struct(c("scored_at"), c("model_version"), (-c("anomaly_label")).alias("neg_label"),
                    c("anomaly_score"))


def latest_verdicts(verdicts: DataFrame, with_count: bool = True) -> DataFrame:
    """One current verdict per request_id among rows with a label.

    ``n_verdicts`` counts the distinct labelled rows of the request.
    """
    labelled = verdicts.filter(F.col("anomaly_label").isNotNull())
    row = F.struct(*[F.col(c) for c in VERDICT_FIELDS])
    aggs = [F.max_by(row, verdict_rank()).alias("v")]
    if with_count:
        aggs.append(F.count_distinct(row).alias("n_verdicts"))
    out = labelled.groupBy("request_id").agg(*aggs)
    cols = [F.col("v." + c).alias(c) for c in VERDICT_FIELDS]
    if with_count:
        cols.append(F.col("n_verdicts"))
    return out.select(cols)


def latest_verdicts_per_version(verdicts: DataFrame) -> DataFrame:
    """One verdict per (request_id, model_version): latest scored_at, -1 on a tie."""
    labelled = verdicts.filter(F.col("anomaly_label").isNotNull())
    row = F.struct(*[F.col(c) for c in VERDICT_FIELDS])
    key = F.struct(F.col("scored_at"), (-F.col("anomaly_label")).alias("neg_label"),
                   F.col("anomaly_score"))
    return (labelled.groupBy("request_id", "model_version").agg(F.max_by(row, key).alias("v"))
            .select([F.col("v." + c).alias(c) for c in VERDICT_FIELDS]))


def normalise_persona(persona: Column) -> Column:
    """Persona trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(persona, r"(?U)^\s+|\s+$", ""))


def current_session_labels(labels: DataFrame) -> DataFrame:
    """One current, normalised label per session id.

    The latest labeled_at wins; among rows tied on it, a 'malicious' persona
    wins, then the smallest normalised persona, then the smallest source.
    """
    norm = labels.withColumn("persona_n", normalise_persona(F.col("persona")))
    payload = F.struct(F.col("persona_n").alias("persona"), F.col("source"), F.col("labeled_at"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rank = F.struct(F.timestamp_diff("MICROSECOND", F.col("labeled_at"), epoch).alias("age"),
                    F.when(F.col("persona_n") == "malicious", 0).otherwise(1).alias("mal"),
                    F.col("persona_n"), F.col("source"))
    raw = F.struct(*[F.col(c) for c in LABEL_FIELDS])
    out = (norm.groupBy("session_id")
           .agg(F.min_by(payload, rank).alias("c"), F.count_distinct(raw).alias("n_labels")))
    return out.select("session_id", F.col("c.persona").alias("persona"),
                      F.col("c.source").alias("source"), F.col("c.labeled_at").alias("labeled_at"),
                      (F.col("c.persona") == "malicious").alias("is_malicious"), "n_labels")

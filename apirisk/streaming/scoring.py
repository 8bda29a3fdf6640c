"""Near-real-time risk scoring of a normalised request stream.

Each micro-batch is scored once, against everything seen up to the end of
that batch: its rows first add their partial profiles (per user, client
address and session, plus label counts per user) to per-batch folders, the
behaviour features are read from the merged profiles, and the forest, its
threshold and the latency percentiles are frozen from a batch fit. Every
folder a batch writes is named by its batch id, so a replay rewrites the same
content and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk import schemas
from apirisk.functions.features import feature_vector, with_request_features
from apirisk.functions import rules
from apirisk.operators import iforest
from apirisk.operators.attach import attach
from apirisk.operators.risk import fill_identity_and_numbers
from apirisk.streaming.state import BatchState


def _sum_by(key: str, *cols: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(key).agg(*[F.sum(c).alias(c) for c in cols])


def _distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


def risk_scorer(model: iforest.Forest, p90: float, p95: float, state_root: str, out_root: str,
                compact_every: int = 20):
    """A foreachBatch function scoring normalised log rows."""
    users_state = BatchState(state_root, "user", _sum_by("Username", "n", "failures", "lat_sum",
                                                         "lat_n"), compact_every)
    pairs_state = BatchState(state_root, "pairs", _distinct, compact_every)
    ip_state = BatchState(state_root, "ip", _sum_by("Client_IP", "n"), compact_every)
    session_state = BatchState(state_root, "session", _sum_by("Session_ID", "n"), compact_every)
    label_state = BatchState(state_root, "labels", _sum_by("Username", "n", "a"), compact_every)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_request_features(batch.drop("_event_ts") if "_event_ts" in batch.columns
                                     else batch).persist()
        # 1. This batch's partial profiles.
        users_state.write(
            rows.filter(F.col("Username").isNotNull()).groupBy("Username")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("IsFailure").cast("bigint").alias("failures"),
                 F.sum(F.col("Response_Time_ms").cast("decimal(30,9)")).alias("lat_sum"),
                 F.count("Response_Time_ms").alias("lat_n")), batch_id)
        pairs_state.write(
            rows.filter(F.col("Username").isNotNull() & F.col("Endpoint").isNotNull())
            .select("Username", "Endpoint").distinct(), batch_id)
        ip_state.write(rows.filter(F.col("Client_IP").isNotNull()).groupBy("Client_IP")
                       .agg(F.count(F.lit(1)).alias("n")), batch_id)
        session_state.write(rows.filter(F.col("Session_ID").isNotNull()).groupBy("Session_ID")
                            .agg(F.count(F.lit(1)).alias("n")), batch_id)
        # 2. Features against everything seen so far.
        users = users_state.upto(spark, batch_id).select(
            "Username", F.col("n").alias("Requests_Per_User"),
            (F.col("failures") * 100.0 / F.col("n")).alias("Failure_Rate_Per_User"),
            (F.col("lat_sum") / F.col("lat_n")).cast("double").alias("Average_Response_Time_User"))
        endpoints = (pairs_state.upto(spark, batch_id).groupBy("Username")
                     .agg(F.count(F.lit(1)).alias("Unique_Endpoints_Per_User")))
        ips = ip_state.upto(spark, batch_id).select("Client_IP", F.col("n").alias("Requests_Per_IP"))
        sessions = session_state.upto(spark, batch_id).select(
            "Session_ID", F.col("n").alias("Requests_Per_Session"))
        feats = attach(rows, users.join(endpoints, "Username", "left"), "Username", "Requests_Per_User")
        feats = attach(feats, ips, "Client_IP", "Requests_Per_IP")
        feats = attach(feats, sessions, "Session_ID", "Requests_Per_Session").select(*schemas.ANOMALY_COLUMNS)
        # 3. Frozen forest and threshold.
        vec = feats.withColumn("features", feature_vector(schemas.MODEL_INPUTS))
        labelled = iforest.label(iforest.score(vec, model), model.score_threshold).drop("features")
        labelled = labelled.persist()
        # 4. Per-user label context so far, then the rules with frozen percentiles.
        filled = fill_identity_and_numbers(labelled.drop("Anomaly_Score"))
        label_state.write(filled.groupBy("Username").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("Anomaly_Label") == -1).alias("a")),
            batch_id)
        ctx = label_state.upto(spark, batch_id).select(
            "Username", F.col("n").alias("user_requests"), F.col("a").alias("user_anomalies"))
        scored = (attach(filled, ctx, "Username", "user_requests")
                  .withColumn("p90", F.lit(p90).cast("double"))
                  .withColumn("p95", F.lit(p95).cast("double")))
        out = rules.apply_rules(scored).select(*schemas.SCORED_COLUMNS)
        out.write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")
        labelled.unpersist()
        rows.unpersist()
    return score_batch

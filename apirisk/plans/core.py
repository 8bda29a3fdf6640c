"""The main flow: clean log, features, current verdicts and risk scores.

``L`` is the clean log, ``E`` the log with request and entity features, ``V``
the current verdict per request, ``A`` the rows of ``E`` that have a verdict
and ``S`` the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk import schemas
from apirisk.functions.features import feature_vector, with_request_features
from apirisk.operators import risk
from apirisk.operators.entity import with_entity_features
from apirisk.operators.verdicts import current_session_labels, latest_verdicts
from apirisk.plans.staging import stage
from apirisk.sources import tables
from apirisk.sources.access_log import validate_access_log


def clean_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """``L``: the validated access log of ``base_dir``."""
    return validate_access_log(tables.read_access_log_text(spark, base_dir))


def staged_clean_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """``L`` written once to the work folder, for jobs that read it several times.

    The entity features read the log four times (three aggregates and the
    rows themselves); from a staged copy each pass scans only the columns it
    needs instead of repeating the de-duplication shuffle.
    """
    return stage(clean_log(spark, base_dir), "clean_log")


def features(log: DataFrame) -> DataFrame:
    """``E``: the clean log with its request and entity features."""
    return with_entity_features(with_request_features(log))


def request_features(log: DataFrame) -> DataFrame:
    return with_request_features(log).select("Seq", "Request_ID", *schemas.REQUEST_FEATURES)


def entity_features(log: DataFrame) -> DataFrame:
    return with_entity_features(log).select("Seq", *schemas.ENTITY_FEATURES)


def feature_matrix(log: DataFrame) -> DataFrame:
    """Seq and the twelve model inputs as one array of doubles."""
    return features(log).select("Seq", feature_vector(schemas.MODEL_INPUTS).alias("features"))


def current_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``V``: one current verdict per request id."""
    return latest_verdicts(tables.read_model_verdicts(spark, base_dir))


def current_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_session_labels(tables.read_session_labels(spark, base_dir))


def attach_verdicts(feats: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``A``: rows with a current verdict, the verdict's label as Anomaly_Label."""
    v = verdicts.select(F.col("request_id").alias("_verdict_request_id"),
                        F.col("anomaly_label").alias("Anomaly_Label"))
    return (feats.join(v, feats["Request_ID"] == v["_verdict_request_id"], "inner")
            .select(*feats.columns, "Anomaly_Label"))


def labelled_requests(spark: SparkSession, base_dir: str,
                      log: DataFrame | None = None) -> DataFrame:
    """``A`` for the tables of ``base_dir``; ``log`` may pass an already staged ``L``."""
    clean = log if log is not None else staged_clean_log(spark, base_dir)
    return attach_verdicts(features(clean), current_verdicts(spark, base_dir))


def score(labelled: DataFrame, keep_tiers: bool = False) -> DataFrame:
    """``S``: fill, per-user context, latency thresholds and rules.

    The filled rows are staged once, so the percentile passes and the final
    projection read Parquet instead of re-running the joins.
    """
    filled = stage(risk.fill_identity_and_numbers(labelled), "filled")
    p90, p95, _ = risk.latency_thresholds(filled)
    return risk.scored_order(risk.score_filled(filled, p90, p95, keep_tiers))


def scored_requests(spark: SparkSession, base_dir: str, keep_tiers: bool = False,
                    reuse: bool = False) -> DataFrame:
    """``S`` for the log and verdicts of ``base_dir``.

    The filled rows are staged inside :func:`score`; deriving ``S`` from them is
    one join with the small per-user context and a projection, so ``S`` itself
    is staged only when ``reuse`` says several passes will read it.
    """
    scored = score(labelled_requests(spark, base_dir), keep_tiers)
    return stage(scored, "scored") if reuse else scored


def scored_columns(scored: DataFrame) -> DataFrame:
    """``S`` with exactly the scored columns (Seq first)."""
    return scored.select(schemas.SCORED_COLUMNS)

"""Jobs over current verdicts and risk scores, and the dashboard reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk import schemas
from apirisk.operators import risk, verdicts
from apirisk.plans import core, reports
from apirisk.plans.staging import stage
from apirisk.sources import tables
from apirisk.sources.tables_store import merge_rows, write_table
from apirisk.session import table_location

log = logging.getLogger(__name__)


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(core.labelled_requests(spark, base_dir), "labelled")


def latest_model_verdicts(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """V: one current verdict per request over all verdicts merged so far.

    The table keeps every distinct verdict, so counts and ties come out the same
    however the verdicts were split into merges.
    """
    target = table or table_location(spark, base_dir, "verdict_rows")
    return verdicts.latest_verdicts(merge_rows(tables.read_model_verdicts(spark, base_dir), target))


def current_session_labels(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """One current persona per session over all labels merged so far."""
    target = table or table_location(spark, base_dir, "session_label_rows")
    return verdicts.current_session_labels(merge_rows(tables.read_session_labels(spark, base_dir), target))


def score_risk(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """S: every clean log request with a current verdict, scored by the rules.

    Writes the risk-score table and logs how many log rows had no verdict.
    """
    log_rows = core.staged_clean_log(spark, base_dir)
    labelled = core.labelled_requests(spark, base_dir, log=log_rows)
    scored = core.scored_columns(core.score(labelled))
    target = table or table_location(spark, base_dir, "risk_scores")
    result = write_table(scored, target)
    total = log_rows.count()
    left_out = total - result.count()
    log.warning("score_risk: %d of %d log requests have no current verdict", left_out, total)
    return result


def user_risk_summary(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Per user: scored requests, anomalies, highest risk score and its category; writes the user summary table."""
    summary = risk.user_risk_summary(core.scored_requests(spark, base_dir))
    target = table or table_location(spark, base_dir, "user_risk_summary")
    return write_table(summary, target)


def anomalous_requests(spark, base_dir):
    """Every logged request whose current verdict is anomalous, with the user, address, endpoint, status, latency and behaviour context an analyst reads first."""
    return reports.anomalous_requests(core.labelled_requests(spark, base_dir))


def anomaly_summary(spark, base_dir):
    """Total, normal and anomalous requests among logged requests with a current verdict, and the anomalous share."""
    return reports.anomaly_summary(core.labelled_requests(spark, base_dir))


def top_anomalous_users(spark, base_dir):
    """The ten users with the most anomalous requests (ties by name), to see who attracts the detector."""
    return reports.top_anomalous_users(core.labelled_requests(spark, base_dir))


def anomalous_endpoints(spark, base_dir):
    """Anomalous requests per endpoint, for every endpoint with at least one: which paths attract abuse."""
    return reports.anomalous_endpoints(core.labelled_requests(spark, base_dir))


def slowest_anomalies(spark, base_dir):
    """The ten slowest anomalous requests, with user, endpoint and failure rate."""
    return reports.slowest_anomalies(core.labelled_requests(spark, base_dir))


def user_anomaly_context(spark, base_dir):
    """Requests and anomalies per user among scored requests: the context the user rules read."""
    return reports.user_anomaly_context(core.labelled_requests(spark, base_dir))


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated p90 and p95 of latency over labelled requests."""
    filled = stage(core.labelled_requests(spark, base_dir)
                   .select(F.coalesce(F.nanvl("Response_Time_ms", F.lit(0.0)), F.lit(0.0))
                           .alias("Response_Time_ms")), "latency")
    p90, p95, n = risk.latency_thresholds(filled)
    return spark.createDataFrame([(float(p90), float(p95), int(n))],
                                 "p90 double, p95 double, n_rows bigint")


def _scored(spark, base_dir, keep_tiers=False):
    return core.scored_requests(spark, base_dir, keep_tiers)


def top_user_summaries(spark, base_dir):
    """The ten users whose riskiest request scores highest, with their volume and anomalies."""
    return reports.top_user_summaries(_scored(spark, base_dir))


def risk_kpis(spark, base_dir):
    """Dashboard headline: requests scored, anomalies, anomaly share and the highest risk score."""
    return reports.risk_kpis(_scored(spark, base_dir))


def risky_user_count(spark, base_dir):
    """How many users have a request scoring at least 65 (high risk)."""
    return reports.risky_user_count(_scored(spark, base_dir))


def risk_categories_present(spark, base_dir):
    """The risk categories that occur, as one sorted comma-separated line."""
    return reports.risk_categories_present(_scored(spark, base_dir))


def risk_category_distribution(spark, base_dir):
    """Scored requests per risk category, always all four in severity order."""
    return reports.risk_category_distribution(_scored(spark, base_dir))


def top_risky_users(spark, base_dir):
    """The ten users with the highest single risk score, for the dashboard bar chart."""
    return reports.top_risky_users(_scored(spark, base_dir))


def suspicious_endpoints(spark, base_dir):
    """The ten endpoints most often hit by high-risk requests (score 65 or more)."""
    return reports.suspicious_endpoints(_scored(spark, base_dir))


def anomaly_timeline(spark, base_dir):
    """Anomalous requests per day from the first to the last anomalous day, quiet days as zero."""
    return reports.anomaly_timeline(_scored(spark, base_dir))


def activity_table(spark, base_dir):
    """Every scored request from highest to lowest risk, with formatted time and explanation."""
    return reports.activity_table(_scored(spark, base_dir))


def ip_risk_summary(spark, base_dir):
    """Risk per client address, exposing addresses that concentrate risky traffic from many users."""
    return reports.ip_risk_summary(_scored(spark, base_dir))


def daily_risk_category_counts(spark, base_dir):
    """Scored requests per day and risk category, zero-filled, to watch the risk mix over time."""
    return reports.daily_risk_category_counts(_scored(spark, base_dir))


def risk_rule_hits(spark, base_dir):
    """How often each rule tier fires and how often its reason survives the four-reason cut."""
    return reports.risk_rule_hits(_scored(spark, base_dir, keep_tiers=True))


def session_risk_summary(spark, base_dir):
    """Risk per session id: requests, anomalies, highest score and span, since attacks come as sessions."""
    return reports.session_risk_summary(_scored(spark, base_dir))


def export_risk_scores(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the scored requests as a CSV folder and a JSON Lines folder.

    Both are read back with the declared schema; their row counts must agree
    with the scored rows. Returns what the CSV folder reads back as.
    """
    from apirisk.sources import exchange
    scored = core.scored_requests(spark, base_dir, reuse=True).select(schemas.SCORED_COLUMNS[1:])
    root = folder or table_location(spark, base_dir, "risk_export")
    exchange.write_csv(scored, f"{root}/csv")
    exchange.write_jsonl(scored, f"{root}/json")
    schema = scored.schema
    from_csv = exchange.read_csv(spark, f"{root}/csv", schema)
    from_json = exchange.read_jsonl(spark, f"{root}/json", schema)
    n, n_csv, n_json = scored.count(), from_csv.count(), from_json.count()
    if not (n == n_csv == n_json):
        raise RuntimeError(f"export read back {n_csv} CSV and {n_json} JSON rows for {n} rows")
    return from_csv


def dashboard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dashboard section over the scored requests, loaded once."""
    from apirisk.plans.dashboard import dashboard_long
    return dashboard_long(core.scored_requests(spark, base_dir, reuse=True))

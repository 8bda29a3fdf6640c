"""Jobs that measure detection quality against reviewed session labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.operators import evaluation, iforest, invented, session_model
from apirisk.operators.verdicts import current_session_labels, latest_verdicts_per_version
from apirisk.plans import core
from apirisk.plans.jobs_model import feature_table, fit_and_save
from apirisk.plans.staging import stage
from apirisk.session import fresh_work_path, table_location
from apirisk.sources import tables
from apirisk.sources.tables_store import write_table


def detection_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and false-positive rate of the current verdicts against malicious sessions."""
    log = core.clean_log(spark, base_dir)
    labels = current_session_labels(tables.read_session_labels(spark, base_dir))
    return evaluation.detection_quality(log, labels, core.current_verdicts(spark, base_dir))


def detection_quality_by_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same quality figures per model version, each version judged on its own latest verdicts."""
    log = core.clean_log(spark, base_dir)
    labels = current_session_labels(tables.read_session_labels(spark, base_dir))
    per_version = latest_verdicts_per_version(tables.read_model_verdicts(spark, base_dir))
    return evaluation.detection_quality(log, labels, per_version, by_version=True)


def detector_threshold_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every possible alert threshold of each detector version would catch and falsely flag."""
    return evaluation.threshold_curve(core.clean_log(spark, base_dir), core.current_labels(spark, base_dir),
                                      tables.read_model_verdicts(spark, base_dir))


def learn_malicious_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of being malicious for every session of the log, learned from the reviewed ones.

    The fitted models are saved as the table ``session_model``; that of fold -1 can
    score the sessions of later logs.
    """
    truth = core.current_labels(spark, base_dir).select(F.col("session_id").alias("Session_ID"), "is_malicious")
    behaviour = session_model.session_behaviour(core.clean_log(spark, base_dir))
    sessions = stage(behaviour.join(truth, "Session_ID", "left"), "sessions")
    models = write_table(spark.createDataFrame(session_model.fit(sessions), session_model.MODEL_SCHEMA),
                         table_location(spark, base_dir, "session_model"))
    return session_model.with_probability(sessions, models).select(
        "Session_ID", "requests", "is_malicious", "malicious_probability")


def backtest_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the detector would have done in practice: fitted on each week, it flags the next.

    Weeks count from the log's first day. One row per week whose previous week has at
    least two requests; a week's behaviour features see that week only.
    """
    return backtest(core.clean_log(spark, base_dir), core.current_labels(spark, base_dir))


def backtest(log: DataFrame, labels: DataFrame) -> DataFrame:
    """See :func:`backtest_detector`. Session labels are only compared with, never learned from."""
    spark = log.sparkSession
    timed = stage(log.filter(F.col("Timestamp").isNotNull()), "timed_log")
    start = timed.agg(F.to_date(F.min("Timestamp"))).first()[0]
    week = F.floor(F.date_diff(F.to_date("Timestamp"), F.lit(start).cast("date")) / 7)
    sizes = dict(timed.groupBy(week).count().collect())  # one number per week
    judged = spark.createDataFrame([], "week_start date, fitted_rows long, Session_ID string, Anomaly_Label int")
    fitted = {w for w in sizes if sizes[w] > 1 and w + 1 in sizes}
    vectors = {w: feature_table(timed.filter(week == w)) for w in sorted(fitted | {w + 1 for w in fitted})}
    for w in sorted(fitted):
        forest, _ = fit_and_save(vectors[w], fresh_work_path(spark, "backtest"))
        flagged = iforest.label(iforest.score(vectors[w + 1], forest), forest.score_threshold)
        judged = judged.unionByName(flagged.select(
            F.lit(start + timedelta(days=7 * (w + 1))).alias("week_start"), F.lit(sizes[w]).cast("long").alias("fitted_rows"),
            "Session_ID", "Anomaly_Label"))
    truth = labels.select(F.col("session_id").alias("Session_ID"), F.coalesce("is_malicious", F.lit(False)).alias("bad"))
    alarm, bad = F.col("Anomaly_Label") == -1, F.col("bad")
    counts = judged.join(truth, "Session_ID", "left").groupBy("week_start", "fitted_rows").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.count_if(alarm).alias("flagged"), F.count_if(bad & alarm).alias("tp"),
        F.count_if(~bad & alarm).alias("fp"), F.count_if(bad & ~alarm).alias("fn"), F.count_if(~bad & ~alarm).alias("tn"))
    return evaluation.with_rates(counts, ["week_start", "fitted_rows", "scored_rows", "flagged"])


def synthesize_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """An invented, labelled access log that behaves like the reviewed one, to share and experiment with.

    It is written as the table ``invented_log``.
    """
    rows = invented.invent(core.clean_log(spark, base_dir), core.current_labels(spark, base_dir))
    return write_table(rows, table_location(spark, base_dir, "invented_log"))

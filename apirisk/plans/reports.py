"""Anomaly and risk reports over labelled (``A``) and scored (``S``) requests.

All are small aggregates or bounded top-k selections; the day dimensions are
generated from the data's own first and last day, so they grow with the time
span, not with the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apirisk.functions import rules
from apirisk.functions.features import format_seconds
from apirisk.operators.risk import top_by, user_risk_summary

def _anomalous() -> F.Column:
    return F.col("Anomaly_Label") == -1


def _percent(part, whole) -> F.Column:
    return F.coalesce(F.bround(F.try_divide(part * 100.0, whole), 2), F.lit(0.0))


# ---- anomaly reports over A -------------------------------------------------

def anomalous_requests(labelled: DataFrame) -> DataFrame:
    return labelled.filter(_anomalous()).select(
        "Seq", "Username", "Client_IP", "Endpoint", "HTTP_Status", "Response_Time_ms",
        "Failure_Rate_Per_User", "Requests_Per_User", "Requests_Per_IP", "Anomaly_Label")


def anomaly_summary(labelled: DataFrame) -> DataFrame:
    agg = labelled.agg(F.count(F.lit(1)).alias("total_requests"),
                       F.count_if(F.col("Anomaly_Label") == 1).alias("normal_requests"),
                       F.count_if(_anomalous()).alias("anomalous_requests"))
    return agg.withColumn("anomaly_percent",
                          _percent(F.col("anomalous_requests"), F.col("total_requests")))


def top_anomalous_users(labelled: DataFrame, n: int = 10) -> DataFrame:
    counts = (labelled.filter(_anomalous() & F.col("Username").isNotNull())
              .groupBy("Username").agg(F.count(F.lit(1)).alias("anomalies")))
    return top_by(counts, n, [F.desc("anomalies"), F.asc("Username")]).select(
        "rank", "Username", "anomalies")


def anomalous_endpoints(labelled: DataFrame) -> DataFrame:
    return (labelled.filter(_anomalous() & F.col("Endpoint").isNotNull())
            .groupBy("Endpoint").agg(F.count(F.lit(1)).alias("anomalies")))


def slowest_anomalies(labelled: DataFrame, n: int = 10) -> DataFrame:
    rows = labelled.filter(_anomalous()).select(
        "Seq", "Username", "Endpoint", "Response_Time_ms", "Failure_Rate_Per_User", "Anomaly_Label")
    return top_by(rows, n, [F.desc_nulls_last("Response_Time_ms"), F.asc("Seq")]).select(
        "rank", "Seq", "Username", "Endpoint", "Response_Time_ms", "Failure_Rate_Per_User",
        "Anomaly_Label")


def user_anomaly_context(labelled: DataFrame) -> DataFrame:
    return (labelled.withColumn("Username", F.coalesce("Username", F.lit("unknown")))
            .groupBy("Username")
            .agg(F.count(F.lit(1)).alias("user_requests"),
                 F.count_if(_anomalous()).alias("user_anomalies")))


# ---- risk reports over S ----------------------------------------------------

def top_user_summaries(scored: DataFrame, n: int = 10) -> DataFrame:
    return top_by(user_risk_summary(scored), n,
                  [F.desc("Highest_Risk_Score"), F.asc("Username")]).select(
        "rank", "Username", "Total_Requests", "Anomalous_Requests", "Highest_Risk_Score",
        "Risk_Category")


def risk_kpis(scored: DataFrame) -> DataFrame:
    agg = scored.agg(F.count(F.lit(1)).alias("total_requests"),
                     F.count_if(_anomalous()).alias("anomalous_requests"),
                     F.max("Risk_Score").alias("highest_risk_score"))
    return agg.select("total_requests", "anomalous_requests",
                      _percent(F.col("anomalous_requests"), F.col("total_requests"))
                      .alias("anomaly_percent"), "highest_risk_score")


def risky_user_count(scored: DataFrame) -> DataFrame:
    per_user = scored.groupBy("Username").agg(F.max("Risk_Score").alias("m"))
    return per_user.agg(F.count_if(F.col("m") >= rules.HIGH_RISK_THRESHOLD)
                        .alias("risky_users"))


def risk_categories_present(scored: DataFrame) -> DataFrame:
    present = scored.groupBy("Risk_Category").agg(F.count(F.lit(1)).alias("n"))
    return present.agg(
        F.coalesce(F.array_join(F.sort_array(F.collect_list("Risk_Category")), ", "),
                   F.lit("")).alias("categories"),
        F.count("Risk_Category").cast("int").alias("n_categories"))


def _category_dimension(spark) -> DataFrame:
    """The four categories with their severity position (a fixed list of four)."""
    rows = [(i + 1, name) for i, (name, _) in enumerate(rules.CATEGORIES)]
    return spark.createDataFrame(rows, "position int, Risk_Category string")


def risk_category_distribution(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("Risk_Category").agg(F.count(F.lit(1)).alias("requests"))
    dim = _category_dimension(scored.sparkSession)
    return (dim.join(F.broadcast(counts), "Risk_Category", "left")
            .select("position", "Risk_Category",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))


def top_risky_users(scored: DataFrame, n: int = 10) -> DataFrame:
    per_user = scored.groupBy("Username").agg(F.max("Risk_Score").alias("Risk_Score"))
    return top_by(per_user, n, [F.desc("Risk_Score"), F.asc("Username")]).select(
        "rank", "Username", "Risk_Score")


def suspicious_endpoints(scored: DataFrame, n: int = 10) -> DataFrame:
    counts = (scored.filter(F.col("Risk_Score") >= rules.HIGH_RISK_THRESHOLD)
              .groupBy("Endpoint").agg(F.count(F.lit(1)).alias("Count")))
    return top_by(counts, n, [F.desc("Count"), F.asc("Endpoint")]).select("rank", "Endpoint", "Count")


def _day_span(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Every calendar day from the first to the last day of ``day_col``."""
    bounds = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return (bounds.filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))


def anomaly_timeline(scored: DataFrame) -> DataFrame:
    days = (scored.filter(_anomalous() & F.col("Timestamp").isNotNull())
            .select(F.to_date("Timestamp").alias("day")))
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("Anomalies"))
    return (_day_span(counts).join(counts, "day", "left")
            .select("day", F.coalesce("Anomalies", F.lit(0)).cast("bigint").alias("Anomalies")))


def activity_table(scored: DataFrame) -> DataFrame:
    """Every scored row, highest risk first, with formatted time.

    The position comes from a global sort: Spark range-partitions the rows, so
    no task holds more than its share, and the positions are numbered from
    per-partition counts.
    """
    ordered = scored.select(
        "Seq", format_seconds(F.col("Timestamp")).alias("Time"), "Username",
        "Client_IP", "Endpoint", "HTTP_Status", "Anomaly_Label", "Risk_Score", "Risk_Category",
        "Detection_Reason")
    return global_position(ordered, [F.desc("Risk_Score"), F.asc("Seq")]).select(
        "position", "Seq", "Time", "Username", "Client_IP", "Endpoint", "HTTP_Status",
        "Anomaly_Label", "Risk_Score", "Risk_Category", "Detection_Reason")


def global_position(df: DataFrame, order: list) -> DataFrame:
    """Add a 1-based ``position`` in a total order without a single-task window.

    Rows are range-partitioned and sorted, and each row records its partition
    and its place inside it; that is staged so both uses below see the same
    split. The small table of per-partition counts gives every partition its
    starting offset, and a row's position is that offset plus its place.
    """
    from apirisk.plans.staging import stage
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_local", F.monotonically_increasing_id()))
    # monotonically_increasing_id holds the partition id in the upper 31 bits
    # and the row's place in the partition in the lower 33 bits.
    sorted_df = sorted_df.withColumn(
        "_idx", F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    placed = stage(sorted_df.drop("_local"), "ordered")
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_off") + F.col("_idx") + 1)
            .drop("_part", "_idx", "_off"))


def ip_risk_summary(scored: DataFrame) -> DataFrame:
    return (scored.groupBy("Client_IP")
            .agg(F.count(F.lit(1)).alias("Total_Requests"),
                 F.count_if(_anomalous()).alias("Anomalous_Requests"),
                 F.countDistinct("Username").alias("Distinct_Users"),
                 F.max("Risk_Score").alias("Highest_Risk_Score"),
                 F.avg("Risk_Score").alias("Mean_Risk_Score"))
            .select("Client_IP", "Total_Requests", "Anomalous_Requests", "Distinct_Users",
                    "Highest_Risk_Score",
                    rules.risk_category(F.col("Highest_Risk_Score")).alias("Risk_Category"),
                    "Mean_Risk_Score"))


def daily_risk_category_counts(scored: DataFrame) -> DataFrame:
    rows = scored.filter(F.col("Timestamp").isNotNull()).select(
        F.to_date("Timestamp").alias("day"), "Risk_Category")
    counts = rows.groupBy("day", "Risk_Category").agg(F.count(F.lit(1)).alias("requests"))
    days = _day_span(rows)
    dim = _category_dimension(scored.sparkSession)
    grid = days.crossJoin(F.broadcast(dim))
    return (grid.join(counts, ["day", "Risk_Category"], "left")
            .select("day", "Risk_Category",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))


def risk_rule_hits(scored_with_tiers: DataFrame) -> DataFrame:
    """Per tier: points, rows where it fires, and rows where its reason is shown."""
    spark = scored_with_tiers.sparkSession
    fired = scored_with_tiers.select(
        F.posexplode("Rule_Tiers").alias("pos", "tier"))
    counts = fired.groupBy("tier").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("pos") < rules.MAX_REASONS).alias("shown"))
    dim = spark.createDataFrame([(i, t.tier, t.points) for i, t in enumerate(rules.TIERS)],
                                "ord int, tier string, points int")
    return (dim.join(F.broadcast(counts), "tier", "left").orderBy("ord")
            .select("tier", "points", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    F.coalesce("shown", F.lit(0)).cast("bigint").alias("shown")))


def session_risk_summary(scored: DataFrame) -> DataFrame:
    return (scored.filter(F.col("Session_ID").isNotNull()).groupBy("Session_ID")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(_anomalous()).alias("anomalies"),
                 F.max("Risk_Score").alias("highest_risk_score"),
                 F.countDistinct("Username").alias("distinct_users"),
                 F.min("Timestamp").alias("first_request"),
                 F.max("Timestamp").alias("last_request"))
            .select("Session_ID", "requests", "anomalies", "highest_risk_score",
                    rules.risk_category(F.col("highest_risk_score")).alias("risk_category"),
                    "distinct_users", "first_request", "last_request"))

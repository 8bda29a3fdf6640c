"""Whole-log behaviour features per user, client address and session.

Each feature is an aggregate over all rows sharing a key, attached back to
every row. The aggregates are built with ``groupBy`` (partial aggregation
before the shuffle, so a hot key such as ``anonymous`` or a NAT address costs
one small partial row per task) and attached so that the rows of a hot key are
spread over many tasks. A null key matches nothing, so its features stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk.functions.features import is_failure
from apirisk.operators.attach import attach


def mean_exact(col: str) -> F.Column:
    """Mean of a double column that does not depend on how rows are split across tasks.

    Values below 10^15 are summed as decimals; larger ones, which a decimal sum
    might not hold, are summed as doubles.
    """
    small = F.abs(F.col(col)) < 1e15
    total = (F.coalesce(F.sum(F.when(small, F.col(col)).cast("decimal(26,9)")).cast("double"), F.lit(0.0))
             + F.coalesce(F.sum(F.when(~small, F.col(col))), F.lit(0.0)))
    return F.when(F.count(col) > 0, total / F.count(col))


def user_stats(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("Username").isNotNull())
            .groupBy("Username")
            .agg(F.count(F.lit(1)).alias("Requests_Per_User"),
                 F.countDistinct("Endpoint").alias("Unique_Endpoints_Per_User"),
                 (F.avg(is_failure(F.col("HTTP_Status"))) * 100).alias("Failure_Rate_Per_User"),
                 mean_exact("Response_Time_ms").alias("Average_Response_Time_User")))


def ip_stats(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("Client_IP").isNotNull()).groupBy("Client_IP")
            .agg(F.count(F.lit(1)).alias("Requests_Per_IP")))


def session_stats(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("Session_ID").isNotNull()).groupBy("Session_ID")
            .agg(F.count(F.lit(1)).alias("Requests_Per_Session")))


def with_entity_features(log: DataFrame) -> DataFrame:
    """Append the six entity features to every row of the clean log."""
    ordered = log.columns + ["Requests_Per_User", "Requests_Per_IP", "Requests_Per_Session",
                             "Unique_Endpoints_Per_User", "Failure_Rate_Per_User",
                             "Average_Response_Time_User"]
    out = attach(log, user_stats(log), "Username", "Requests_Per_User")
    out = attach(out, ip_stats(log), "Client_IP", "Requests_Per_IP")
    out = attach(out, session_stats(log), "Session_ID", "Requests_Per_Session")
    return out.select(ordered)


def user_profiles(log: DataFrame) -> DataFrame:
    """One profile per non-null user: volume, endpoints, failures, latency, span."""
    return (log.filter(F.col("Username").isNotNull()).groupBy("Username")
            .agg(F.count(F.lit(1)).alias("Requests"),
                 F.countDistinct("Endpoint").alias("Unique_Endpoints"),
                 F.count_if(F.col("HTTP_Status") >= 400).alias("Failures"),
                 mean_exact("Response_Time_ms").alias("Average_Response_Time"),
                 F.min("Timestamp").alias("First_Seen"),
                 F.max("Timestamp").alias("Last_Seen"),
                 F.countDistinct("Client_IP").alias("Distinct_IPs"),
                 F.countDistinct("Session_ID").alias("Distinct_Sessions"))
            .select("Username", "Requests", "Unique_Endpoints", "Failures",
                    (F.col("Failures") * 100.0 / F.col("Requests")).alias("Failure_Rate"),
                    "Average_Response_Time", "First_Seen", "Last_Seen",
                    "Distinct_IPs", "Distinct_Sessions"))


def ip_profiles(log: DataFrame) -> DataFrame:
    """One profile per non-null client address."""
    return (log.filter(F.col("Client_IP").isNotNull()).groupBy("Client_IP")
            .agg(F.count(F.lit(1)).alias("Requests"),
                 F.countDistinct("Username").alias("Distinct_Users"),
                 F.countDistinct("Session_ID").alias("Distinct_Sessions"),
                 F.countDistinct("Endpoint").alias("Distinct_Endpoints"),
                 F.count_if(F.col("HTTP_Status") >= 400).alias("Failures"),
                 F.min("Timestamp").alias("First_Seen"),
                 F.max("Timestamp").alias("Last_Seen")))

"""Successful logins that follow failed ones on the same account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apirisk.operators.ordered import range_sliced, with_running_sum
from apirisk.operators.temporal import LOGIN_PATH, is_failed_login


def is_successful_login() -> Column:
    """POST /login answered with the redirect that follows a right password."""
    return (F.col("Endpoint") == LOGIN_PATH) & (F.col("HTTP_Method") == "POST") & (F.col("HTTP_Status") == 302)


def takeover_suspects(log: DataFrame) -> DataFrame:
    """One row per successful login with failed ones since the account's previous success.

    Logins are numbered by the successes before them, so each failure belongs to
    the one success that ends its run, or to none. The numbers come from running
    counts over slices of an account's logins: an account under constant attack is
    spread over many tasks.
    """
    logins = log.filter(F.col("Timestamp").isNotNull() & (F.col("Username") != "anonymous")
                        & (is_failed_login() | is_successful_login())).select(
        "Seq", "Username", "Timestamp", "Client_IP", is_successful_login().cast("int").alias("success"))
    order = ["Timestamp", "Seq"]
    numbered = with_running_sum(range_sliced(logins, ["Username"], order), ["Username"], order, F.col("success"), "_successes")
    runs = numbered.withColumn("_run", F.col("_successes") - F.col("success"))
    won = runs.filter("success = 1").select("Seq", "Username", "Timestamp", "Client_IP", "_run")
    failed = (runs.filter("success = 0").groupBy("Username", "_run", F.col("Client_IP").alias("_from"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min("Timestamp").alias("_first")))
    suspects = (won.join(failed, ["Username", "_run"]).groupBy("Seq", "Username", "Timestamp", "Client_IP")
                .agg(F.sum("_n").alias("failed_logins"),
                     F.sum(F.when(F.col("_from") == F.col("Client_IP"), F.col("_n")).otherwise(0)).alias("failed_from_same_ip"),
                     F.count("_from").alias("failed_ips"), F.min("_first").alias("first_failure")))
    first_use = won.groupBy("Username", "Client_IP").agg(F.min(F.struct("Timestamp", "Seq")).getField("Seq").alias("_known"))
    return (suspects.join(first_use, ["Username", "Client_IP"], "left")
            .withColumn("new_ip", F.when(F.col("Client_IP").isNotNull(), F.col("Seq") == F.col("_known")))
            .select("Seq", "Username", "Timestamp", "Client_IP", "failed_logins", "failed_from_same_ip", "failed_ips",
                    "first_failure", "new_ip"))

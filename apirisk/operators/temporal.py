"""Time-based behaviour: request rates, failed logins, gaps, sessions, trends.

Windows on event time are tumbling or sliding ``window()`` groups (partial
aggregation before the shuffle). Orderings within a user use the balanced
slices of :mod:`apirisk.operators.ordered`. Day grids are generated from the
first and last day of the data, so they grow with the time span only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apirisk.operators import ordered

LOGIN_PATH = "/login"
FAILED_LOGIN_STATUSES = (200, 401, 403)
INACTIVITY_GAP_SECONDS = 30 * 60


def is_failed_login(df_cols=None) -> Column:
    """POST /login answered 200 (a wrong password), 401 or 403; 302 is a success."""
    return ((F.col("Endpoint") == LOGIN_PATH) & (F.col("HTTP_Method") == "POST")
            & F.col("HTTP_Status").isin(*FAILED_LOGIN_STATUSES))


def request_rate(log: DataFrame, key: str, size: str, slide: str | None = None,
                 distinct: str | None = None) -> DataFrame:
    """Rows per key and tumbling (or sliding) window on Timestamp."""
    rows = log.filter(F.col("Timestamp").isNotNull() & F.col(key).isNotNull())
    w = F.window("Timestamp", size, slide) if slide else F.window("Timestamp", size)
    aggs = [F.count(F.lit(1)).alias("requests")]
    if distinct:
        aggs.append(F.countDistinct(distinct).alias(f"distinct_{distinct.lower()}s"))
    out = rows.groupBy(key, w.alias("w")).agg(*aggs)
    return out.select(key, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), *[a for a in out.columns
                                                            if a not in (key, "w")])


def request_rate_per_minute(log: DataFrame) -> DataFrame:
    return request_rate(log, "Client_IP", "1 minute")


def request_rate_sliding(log: DataFrame) -> DataFrame:
    out = request_rate(log, "Username", "5 minutes", "1 minute", distinct="Endpoint")
    return out.withColumnRenamed("distinct_endpoints", "distinct_endpoints")


def failed_auth_frequency(log: DataFrame, size: str = "10 minutes") -> DataFrame:
    rows = log.filter(F.col("Timestamp").isNotNull() & F.col("Client_IP").isNotNull()
                      & is_failed_login())
    out = rows.groupBy("Client_IP", F.window("Timestamp", size).alias("w")).agg(
        F.count(F.lit(1)).alias("failed_logins"),
        F.countDistinct("Username").alias("distinct_usernames"))
    return out.select("Client_IP", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "failed_logins", "distinct_usernames")


def brute_force_login_sources(failed: DataFrame, threshold: int = 10) -> DataFrame:
    """Addresses with a window of at least ``threshold`` failed logins."""
    per_ip = failed.groupBy("Client_IP").agg(
        F.count_if(F.col("failed_logins") >= threshold).alias("burst_windows"),
        F.max("failed_logins").alias("peak_failed_logins"),
        F.min_by("window_start", F.struct(-F.col("failed_logins"), F.col("window_start")))
        .alias("peak_window_start"),
        F.sum("failed_logins").alias("total_failed_logins"),
        F.max("distinct_usernames").alias("max_distinct_usernames"))
    return per_ip.filter(F.col("burst_windows") > 0)


def inter_request_gaps(log: DataFrame) -> DataFrame:
    """Seconds since the same user's previous request (by Timestamp, then Seq)."""
    rows = log.filter(F.col("Timestamp").isNotNull() & F.col("Username").isNotNull()).select(
        "Seq", "Username", "Timestamp")
    order = ["Timestamp", "Seq"]
    sliced = ordered.range_sliced(rows, ["Username"], order)
    prev = ordered.with_previous(sliced, ["Username"], order, ["Timestamp"])
    return prev.select("Seq", "Username", "Timestamp",
                       F.timestamp_diff("SECOND", F.col("prev_Timestamp"), F.col("Timestamp"))
                       .alias("gap_seconds"))


def inter_request_gap_stats(gaps: DataFrame) -> DataFrame:
    g = F.col("gap_seconds")
    return (gaps.filter(g.isNotNull()).groupBy("Username")
            .agg(F.count(F.lit(1)).alias("n_gaps"), F.avg(g).alias("mean_gap"),
                 F.stddev_samp(g).alias("std_gap"), F.min(g).alias("min_gap"),
                 F.max(g).alias("max_gap"), F.count_if(g == 0).alias("zero_gaps")))


def endpoint_repetition(log: DataFrame) -> DataFrame:
    """Hits, share and rank of each endpoint within each user's traffic."""
    hits = (log.filter(F.col("Username").isNotNull() & F.col("Endpoint").isNotNull())
            .groupBy("Username", "Endpoint").agg(F.count(F.lit(1)).alias("hits")))
    totals = hits.groupBy("Username").agg(F.sum("hits").alias("_total"))
    order = [F.desc("hits"), F.asc("Endpoint")]
    sliced = ordered.range_sliced(hits, ["Username"], [-F.col("hits"), F.col("Endpoint")])
    ranked = ordered.with_running_sum(sliced, ["Username"], order, F.lit(1), "rank")
    return (ranked.join(totals, "Username")
            .select("Username", "Endpoint", "hits", (F.col("hits") / F.col("_total")).alias("share"),
                    F.col("rank").cast("int").alias("rank")))


def session_duration(log: DataFrame) -> DataFrame:
    out = (log.filter(F.col("Session_ID").isNotNull()).groupBy("Session_ID")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.min("Timestamp").alias("first_request"),
                F.max("Timestamp").alias("last_request"),
                F.countDistinct("Username").alias("distinct_users"),
                F.countDistinct("Endpoint").alias("distinct_endpoints")))
    return out.select("Session_ID", "requests", "first_request", "last_request",
                      F.timestamp_diff("SECOND", "first_request", "last_request")
                      .alias("duration_seconds"), "distinct_users", "distinct_endpoints")


def inactivity_sessions(log: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS) -> DataFrame:
    """Split each user's requests into sessions at gaps longer than ``gap_seconds``."""
    rows = log.filter(F.col("Timestamp").isNotNull() & F.col("Username").isNotNull()).select(
        "Seq", "Username", "Timestamp")
    order = ["Timestamp", "Seq"]
    sliced = ordered.range_sliced(rows, ["Username"], order)
    prev = ordered.with_previous(sliced, ["Username"], order, ["Timestamp"])
    starts = F.when(F.col("prev_Timestamp").isNull()
                    | (F.timestamp_diff("SECOND", "prev_Timestamp", "Timestamp") > gap_seconds),
                    1).otherwise(0)
    flagged = prev.withColumn("_start", starts)
    indexed = ordered.with_running_sum(flagged, ["Username"], order, F.col("_start"),
                                       "session_index")
    out = indexed.groupBy("Username", "session_index").agg(
        F.min("Timestamp").alias("session_start"), F.max("Timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("requests"))
    return out.select("Username", F.col("session_index").cast("int").alias("session_index"),
                      "session_start", "session_end", "requests",
                      F.timestamp_diff("SECOND", "session_start", "session_end")
                      .alias("duration_seconds"))


def _days_between(lo: Column, hi: Column) -> Column:
    return F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))


def pattern_change(log: DataFrame, lookback: int = 7) -> DataFrame:
    """Daily volume per user against the user's previous ``lookback`` days."""
    rows = log.filter(F.col("Timestamp").isNotNull() & F.col("Username").isNotNull()).select(
        "Username", F.to_date("Timestamp").alias("day"))
    span = log.filter(F.col("Timestamp").isNotNull()).agg(
        F.max(F.to_date("Timestamp")).alias("last_day"))
    counts = rows.groupBy("Username", "day").agg(F.count(F.lit(1)).alias("requests"))
    firsts = counts.groupBy("Username").agg(F.min("day").alias("first_day"))
    grid = (firsts.crossJoin(F.broadcast(span))
            .select("Username", F.explode(_days_between(F.col("first_day"), F.col("last_day")))
                    .alias("day")))
    daily = (grid.join(counts, ["Username", "day"], "left")
             .withColumn("requests", F.coalesce("requests", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("Username").orderBy("day").rowsBetween(-lookback, -1)
    out = daily.select("Username", "day", "requests",
                       F.avg("requests").over(w).alias("baseline_mean"),
                       F.stddev_samp("requests").over(w).alias("baseline_std"),
                       F.count("requests").over(w).alias("_n"))
    z = F.when((F.col("_n") >= 2) & (F.col("baseline_std") != 0),
               (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_std"))
    return out.select("Username", "day", "requests",
                      F.when(F.col("_n") >= 1, F.col("baseline_mean")).alias("baseline_mean"),
                      F.when(F.col("_n") >= 2, F.col("baseline_std")).alias("baseline_std"),
                      z.alias("z_score"))


def traffic_trend(log: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily volume with day-on-day change and a moving average (days are few)."""
    rows = log.filter(F.col("Timestamp").isNotNull()).withColumn("day", F.to_date("Timestamp"))
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("Username").alias("distinct_users"),
        F.count_if(F.col("HTTP_Status") >= 400).alias("failures"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(_days_between(F.col("lo"), F.col("hi"))).alias("day"))
    daily = days.join(per_day, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                 for c in ("requests", "distinct_users", "failures")])
    # One row per calendar day: the window below sorts only as many rows as days.
    w = Window.orderBy("day")
    return daily.select(
        "day", "requests",
        (F.col("requests") - F.lag("requests").over(w)).alias("change"),
        F.avg("requests").over(w.rowsBetween(-(window_days - 1), 0)).alias("moving_avg"),
        "distinct_users", "failures")


def hourly_traffic_heatmap(with_features: DataFrame) -> DataFrame:
    out = (with_features.filter(F.col("Timestamp").isNotNull()).groupBy("DayOfWeek", "Hour")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("IsFailure") == 1).alias("failures"),
                F.countDistinct("Username").alias("distinct_users")))
    return out.withColumn("failure_rate", F.col("failures") * 100.0 / F.col("requests"))


def endpoint_latency_profile(log: DataFrame) -> DataFrame:
    base = (log.filter(F.col("Endpoint").isNotNull()).groupBy("Endpoint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("HTTP_Status") >= 400).alias("failures"),
                 F.avg("Response_Time_ms").alias("mean_ms"),
                 F.max("Response_Time_ms").alias("max_ms"),
                 F.countDistinct("Username").alias("distinct_users")))
    pct = ordered.grouped_exact_percentiles(log.filter(F.col("Endpoint").isNotNull()),
                                            ["Endpoint"], "Response_Time_ms", [0.5, 0.95], "Seq")
    return (base.join(pct, "Endpoint", "left")
            .select("Endpoint", "requests", "failures", "mean_ms",
                    F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms"), "max_ms",
                    "distinct_users"))


def sensitive_endpoint_probes(log: DataFrame) -> DataFrame:
    from apirisk.functions.rules import is_sensitive_endpoint
    rows = log.filter(F.col("Client_IP").isNotNull() & is_sensitive_endpoint(F.col("Endpoint")))
    return rows.groupBy("Client_IP").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(F.col("HTTP_Status") >= 400).alias("failed_probes"),
        F.countDistinct("Endpoint").alias("distinct_paths"),
        F.countDistinct("Username").alias("distinct_users"),
        F.min("Timestamp").alias("first_probe"), F.max("Timestamp").alias("last_probe"))


def user_agent_profile(log: DataFrame) -> DataFrame:
    """Per User-Agent text: volume, users, addresses, failures and sensitive-path hits.

    Scanners often announce themselves in this header (sqlmap, curl, scripts).
    """
    from apirisk.functions.rules import is_sensitive_endpoint
    rows = log.filter(F.col("User_Agent").isNotNull())
    out = rows.groupBy("User_Agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("Username").alias("distinct_users"),
        F.countDistinct("Client_IP").alias("distinct_ips"),
        F.count_if(F.col("HTTP_Status") >= 400).alias("failures"),
        F.count_if(is_sensitive_endpoint(F.col("Endpoint"))).alias("sensitive_requests"),
        F.min("Timestamp").alias("first_seen"), F.max("Timestamp").alias("last_seen"))
    return out.select("User_Agent", "requests", "distinct_users", "distinct_ips", "failures",
                      (F.col("failures") * 100.0 / F.col("requests")).alias("failure_rate"),
                      "sensitive_requests", "first_seen", "last_seen")

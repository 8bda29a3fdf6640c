"""Hand-worked cases for the request features, the risk rules and the clean log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from apirisk.functions.features import with_request_features
from apirisk.operators import risk
from apirisk.operators.entity import with_entity_features
from apirisk.sources.access_log import quarantine_access_log, validate_access_log


def test_request_features_edge_values(spark):
    rows = [(1, dt.datetime(2024, 1, 5, 10), 199, "GET"), (2, dt.datetime(2024, 1, 6, 0), 200, "POST"),
            (3, dt.datetime(2024, 1, 7, 23), 399, "get"), (4, None, 400, "PUT"),
            (5, None, None, None)]
    df = spark.createDataFrame(rows, "Seq long, Timestamp timestamp_ntz, HTTP_Status int, HTTP_Method string")
    got = {r.Seq: r for r in with_request_features(df).collect()}
    assert (got[1].DayOfWeek, got[1].IsWeekend, got[1].Hour) == ("Friday", 0, 10)
    assert (got[2].DayOfWeek, got[2].IsWeekend) == ("Saturday", 1)
    assert (got[3].DayOfWeek, got[3].IsWeekend) == ("Sunday", 1)
    assert (got[4].Hour, got[4].DayOfWeek, got[4].IsWeekend) == (None, None, 0)
    assert [(got[i].IsSuccess, got[i].IsFailure) for i in range(1, 6)] == [
        (0, 0), (1, 0), (1, 0), (0, 1), (0, 0)]
    assert [got[i].HTTP_Method_Encoded for i in range(1, 6)] == [0, 1, -1, -1, -1]


def test_null_key_gives_null_entity_features(spark):
    rows = [(1, None, "e"), (2, None, "e"), (3, "a", "e"), (4, "a", "f")]
    df = spark.createDataFrame(rows, "Seq long, Username string, Endpoint string") \
        .withColumn("Client_IP", F.lit("x")).withColumn("Session_ID", F.lit(None).cast("string")) \
        .withColumn("HTTP_Status", F.lit(200)).withColumn("Response_Time_ms", F.lit(1.0))
    got = {r.Seq: r for r in with_entity_features(df).collect()}
    assert [got[i].Requests_Per_User for i in range(1, 5)] == [None, None, 2, 2]
    assert got[3].Unique_Endpoints_Per_User == 2
    assert got[1].Requests_Per_IP == 4 and got[1].Requests_Per_Session is None


WORKED = [
    # Seq, user, endpoint, status, ms, fail, ip, sess, uniq, label, score, category
    (1, "a", "/", 200, 10.0, 0.0, 1, 1, 1, 1, 0, "Low Risk"),
    (2, "a", "/phpinfo", 429, 20.0, 24.99, 99, 39, 19, 1, 0, "Low Risk"),
    (3, "a", "/.env", 404, 30.0, 25.0, 100, 1, 1, 1, 24, "Low Risk"),
    (4, "a", "/ADMIN/x", 500, 40.0, 0.0, 1, 1, 1, 1, 35, "Medium Risk"),
    (5, "b", "/login", 200, 50.0, 0.0, 1, 1, 1, -1, 46, "Medium Risk"),
    (6, "b", "/dbx", 302, 60.0, 0.0, 1, 40, 1, 1, 34, "Low Risk"),
    (7, "c", "/login", 200, 70.0, 50.0, 1, 1, 1, -1, 62, "Medium Risk"),
    (8, "d", "/login", 400, 80.0, 25.0, 1, 1, 20, -1, 84, "High Risk"),
    (9, "d", "/login", 599, 90.0, 50.0, 1, 1, 1, -1, 85, "Critical Risk"),
    (10, None, None, None, 100.0, float("nan"), None, None, None, 1, 0, "Low Risk"),
    (11, "c", "/", 200, 110.0, 0.0, 1, 1, 20, -1, 65, "High Risk"),
    (12, "d", "/.git/config", 503, 1000.0, 50.0, 100, 1, 1, -1, 100, "Critical Risk"),
]


def _worked_frame(spark):
    rows = [(s, u, e, st, ms, f, ip, se, uq, lb) for s, u, e, st, ms, f, ip, se, uq, lb, *_ in WORKED]
    return spark.createDataFrame(rows, "Seq long, Username string, Endpoint string, HTTP_Status int, "
                                 "Response_Time_ms double, Failure_Rate_Per_User double, "
                                 "Requests_Per_IP long, Requests_Per_Session long, "
                                 "Unique_Endpoints_Per_User long, Anomaly_Label int") \
        .withColumn("Client_IP", F.lit("x"))


def test_worked_scoring_case(spark):
    filled = risk.fill_identity_and_numbers(_worked_frame(spark))
    p90, p95, n = risk.latency_thresholds(filled)
    assert (round(p90, 6), round(p95, 6), n) == (109.0, 510.5, 12)
    got = {r.Seq: r for r in risk.score_filled(filled, p90, p95).collect()}
    for s, *_, score, category in WORKED:
        assert (got[s].Risk_Score, got[s].Risk_Category) == (score, category), s
    assert got[12].Detection_Reason.count("; ") == 3
    assert got[1].Detection_Reason == "No strong suspicious signals"
    assert got[4].Detection_Reason == ("Accessed sensitive endpoint /ADMIN/x; "
                                       "Received a server-side failure status")
    summary = {r.Username: (r.Total_Requests, r.Anomalous_Requests, r.Highest_Risk_Score)
               for r in risk.user_risk_summary(risk.score_filled(filled, p90, p95)).collect()}
    assert summary == {"a": (4, 0, 35), "b": (2, 1, 46), "c": (2, 2, 65), "d": (3, 3, 100),
                       "unknown": (1, 0, 0)}


def test_missing_label_names_the_column(spark):
    df = spark.createDataFrame([(1, "a")], "Seq long, Username string")
    try:
        risk.fill_identity_and_numbers(df)
    except ValueError as e:
        assert "Anomaly_Label" in str(e)
    else:
        raise AssertionError("expected an error")


def test_equal_latencies_all_get_top_tier(spark):
    df = spark.createDataFrame([(i, "u", 5.0, 1) for i in range(5)],
                               "Seq long, Username string, Response_Time_ms double, Anomaly_Label int")
    filled = risk.fill_identity_and_numbers(df.withColumn("Endpoint", F.lit("/"))
                                            .withColumn("Client_IP", F.lit("x")))
    p90, p95, _ = risk.latency_thresholds(filled)
    assert {r.Risk_Score for r in risk.score_filled(filled, p90, p95).collect()} == {10}


def _text_log(spark, rows):
    cols = ["Seq", "Timestamp", "Username", "Client_IP", "Endpoint", "HTTP_Method", "HTTP_Status",
            "Response_Time_ms", "User_Agent", "Session_ID", "Request_ID"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'Seq' else 'string'}" for c in cols))


def test_validation_and_quarantine(spark):
    header = ["Timestamp", "Username", "Client_IP", "Endpoint", "HTTP_Method", "HTTP_Status",
              "Response_Time_ms", "User_Agent", "Session_ID", "Request_ID"]
    rows = [
        (1, "2026-03-02 10:00:00", "a", "1.1.1.1", "/", "GET", "200", "45.5", "ua", "s", "r1"),
        (2, *header),
        (3, "2026-03-02 10:00:00", "a", "1.1.1.1", "/", "GET", "200", "45.5", "ua", "s", "r1"),
        (4, "2026-02-30 10:00:00", "", "1.1.1.1", "/", "GET", "-", "NaN", "ua", "s", "r2"),
        (5, "2026-03-02T10:00:00", "b", "", "", "GET", "", "", "", "s", "r3"),
        (6, "2026-03-02 10:00:01", "b", "x", "/", "GET", "404", "1532.07", "ua", "s", "r4"),
    ]
    raw = _text_log(spark, rows)
    clean = {r.Seq: r for r in validate_access_log(raw).collect()}
    assert sorted(clean) == [1, 4, 5, 6]
    assert clean[4].Timestamp is None and clean[4].Username is None
    assert clean[4].HTTP_Status is None and clean[4].Response_Time_ms is None
    assert clean[5].Timestamp is None and clean[5].Endpoint is None
    assert clean[6].Response_Time_ms == 1532.07 and clean[6].HTTP_Status == 404
    issues = sorted((r.Seq, r.issue, r.raw_value) for r in quarantine_access_log(raw).collect())
    assert issues == [
        (2, "header_line", None), (3, "repeated_request", None),
        (4, "bad_latency", "NaN"), (4, "bad_status", "-"), (4, "bad_timestamp", "2026-02-30 10:00:00"),
        (5, "bad_latency", ""), (5, "bad_status", ""), (5, "bad_timestamp", "2026-03-02T10:00:00"),
    ]


def test_time_features_do_not_depend_on_session_zone(spark):
    from apirisk.plans.reports import activity_table
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2026-03-08 does not exist in New York (clocks skip an hour).
        df = spark.createDataFrame([(1, dt.datetime(2026, 3, 8, 2, 30, 15), 200, "GET")],
                                   "Seq long, Timestamp timestamp_ntz, HTTP_Status int, HTTP_Method string")
        r = with_request_features(df).first()
        assert (r.Hour, r.DayOfWeek, r.IsWeekend) == (2, "Sunday", 1)
        scored = df.select("Seq", "Timestamp", F.lit("u").alias("Username"), F.lit("x").alias("Client_IP"),
                           F.lit("/").alias("Endpoint"), "HTTP_Status", F.lit(1).alias("Anomaly_Label"),
                           F.lit(0).alias("Risk_Score"), F.lit("Low Risk").alias("Risk_Category"),
                           F.lit("none").alias("Detection_Reason"))
        assert activity_table(scored).first().Time == "2026-03-08 02:30:15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

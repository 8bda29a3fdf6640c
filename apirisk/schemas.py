"""Declared schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten access-log columns in the order the logger writes them.
LOG_COLUMNS = [
    "Timestamp", "Username", "Client_IP", "Endpoint", "HTTP_Method",
    "HTTP_Status", "Response_Time_ms", "User_Agent", "Session_ID", "Request_ID",
]

# The access log as text, as its CSV file holds it, with the line position.
LOG_TEXT_SCHEMA = T.StructType(
    [T.StructField("Seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LOG_COLUMNS]
)

# The clean, typed log that every later job reads.
CLEAN_LOG_SCHEMA = T.StructType([
    T.StructField("Seq", T.LongType()),
    T.StructField("Timestamp", T.TimestampNTZType()),
    T.StructField("Username", T.StringType()),
    T.StructField("Client_IP", T.StringType()),
    T.StructField("Endpoint", T.StringType()),
    T.StructField("HTTP_Method", T.StringType()),
    T.StructField("HTTP_Status", T.IntegerType()),
    T.StructField("Response_Time_ms", T.DoubleType()),
    T.StructField("User_Agent", T.StringType()),
    T.StructField("Session_ID", T.StringType()),
    T.StructField("Request_ID", T.StringType()),
])
CLEAN_LOG_COLUMNS = [f.name for f in CLEAN_LOG_SCHEMA.fields]

GATEWAY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("elapsed_ms", T.DoubleType()),
    T.StructField("remote_addr", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("session_user", T.StringType()),
    T.StructField("cookie_session_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

VERDICT_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("anomaly_label", T.IntegerType()),
])

SESSION_LABEL_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("persona", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("labeled_at", T.TimestampNTZType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Per-request features derived from one log row.
REQUEST_FEATURES = ["Hour", "DayOfWeek", "IsWeekend", "IsSuccess", "IsFailure",
                    "HTTP_Method_Encoded"]

# Whole-log behaviour features per user, client address and session.
ENTITY_FEATURES = ["Requests_Per_User", "Requests_Per_IP", "Requests_Per_Session",
                   "Unique_Endpoints_Per_User", "Failure_Rate_Per_User",
                   "Average_Response_Time_User"]

# The twelve model inputs, in the order the forest sees them.
MODEL_INPUTS = ["Hour", "IsWeekend", "HTTP_Method_Encoded", "HTTP_Status",
                "Response_Time_ms", "IsFailure"] + ENTITY_FEATURES

ANOMALY_COLUMNS = CLEAN_LOG_COLUMNS + REQUEST_FEATURES + ENTITY_FEATURES
RISK_COLUMNS = ["Risk_Score", "Risk_Category", "Detection_Reason"]
SCORED_COLUMNS = ANOMALY_COLUMNS + ["Anomaly_Label"] + RISK_COLUMNS

USER_SUMMARY_SCHEMA = T.StructType([
    T.StructField("Username", T.StringType()),
    T.StructField("Total_Requests", T.LongType()),
    T.StructField("Anomalous_Requests", T.LongType()),
    T.StructField("Highest_Risk_Score", T.IntegerType()),
    T.StructField("Risk_Category", T.StringType()),
])

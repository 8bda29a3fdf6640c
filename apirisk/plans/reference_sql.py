"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each statement reads the input tables as views named after them
(access_log, model_verdicts, session_labels). The shared definitions (clean
log, features, current verdicts, risk scores) live in the ``sql`` folder and
are prepended as common table expressions. Tests run these in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

from apirisk.schemas import MODEL_INPUTS

_SQL_DIR = Path(__file__).with_name("sql")
_CHAIN = ["clean_log", "log_features", "current_verdicts", "risk_scores"]


def _with(upto: str) -> str:
    parts = []
    for name in _CHAIN[: _CHAIN.index(upto) + 1]:
        text = (_SQL_DIR / f"{name}.sql").read_text()
        parts.append("\n".join(line for line in text.splitlines() if not line.startswith("--")))
    return "WITH " + ",\n".join(parts) + "\n"


VALIDATE_ACCESS_LOG_SQL = "SELECT * FROM clean_log"
REQUEST_FEATURES_SQL = ("SELECT Seq, Request_ID, Hour, DayOfWeek, IsWeekend, IsSuccess, IsFailure, "
                        "HTTP_Method_Encoded FROM request_features")
ENTITY_FEATURES_SQL = ("SELECT Seq, Requests_Per_User, Requests_Per_IP, Requests_Per_Session, "
                       "Unique_Endpoints_Per_User, Failure_Rate_Per_User, Average_Response_Time_User "
                       "FROM log_features")
NULL_COUNTS_SQL = """
SELECT column_name, null_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE Seq IS NULL) AS "Seq",
     count(*) FILTER (WHERE "Timestamp" IS NULL) AS "Timestamp",
     count(*) FILTER (WHERE Username IS NULL) AS Username,
     count(*) FILTER (WHERE Client_IP IS NULL) AS Client_IP,
     count(*) FILTER (WHERE Endpoint IS NULL) AS Endpoint,
     count(*) FILTER (WHERE HTTP_Method IS NULL) AS HTTP_Method,
     count(*) FILTER (WHERE HTTP_Status IS NULL) AS HTTP_Status,
     count(*) FILTER (WHERE Response_Time_ms IS NULL) AS Response_Time_ms,
     count(*) FILTER (WHERE User_Agent IS NULL) AS User_Agent,
     count(*) FILTER (WHERE Session_ID IS NULL) AS Session_ID,
     count(*) FILTER (WHERE Request_ID IS NULL) AS Request_ID FROM clean_log)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""
TIME_RANGE_SQL = ("SELECT min(\"Timestamp\") AS first_request, max(\"Timestamp\") AS last_request, "
                  "count(*) FILTER (WHERE \"Timestamp\" IS NULL) AS rows_without_time FROM clean_log")
PREVIEW_ROWS_SQL = ("SELECT Seq, \"Timestamp\", Username, Client_IP, Endpoint, HTTP_Method, "
                    "HTTP_Status, Response_Time_ms FROM clean_log ORDER BY Seq LIMIT 5")
VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*) AS count FROM (
  SELECT 'Hour' AS column_name, CAST(Hour AS VARCHAR) AS value FROM request_features
  UNION ALL SELECT 'DayOfWeek', DayOfWeek FROM request_features
  UNION ALL SELECT 'HTTP_Method_Encoded', CAST(HTTP_Method_Encoded AS VARCHAR) FROM request_features
  UNION ALL SELECT 'IsSuccess', CAST(IsSuccess AS VARCHAR) FROM request_features
  UNION ALL SELECT 'IsFailure', CAST(IsFailure AS VARCHAR) FROM request_features
  UNION ALL SELECT 'HTTP_Status', CAST(HTTP_Status AS VARCHAR) FROM request_features)
WHERE value IS NOT NULL GROUP BY ALL
"""
USER_PROFILES_SQL = """
SELECT Username, count(*) AS Requests, count(DISTINCT Endpoint) AS Unique_Endpoints,
  count(*) FILTER (WHERE HTTP_Status >= 400) AS Failures,
  100.0 * count(*) FILTER (WHERE HTTP_Status >= 400) / count(*) AS Failure_Rate,
  avg(Response_Time_ms) AS Average_Response_Time, min("Timestamp") AS First_Seen,
  max("Timestamp") AS Last_Seen, count(DISTINCT Client_IP) AS Distinct_IPs,
  count(DISTINCT Session_ID) AS Distinct_Sessions
FROM clean_log WHERE Username IS NOT NULL GROUP BY Username
"""
IP_PROFILES_SQL = """
SELECT Client_IP, count(*) AS Requests, count(DISTINCT Username) AS Distinct_Users,
  count(DISTINCT Session_ID) AS Distinct_Sessions, count(DISTINCT Endpoint) AS Distinct_Endpoints,
  count(*) FILTER (WHERE HTTP_Status >= 400) AS Failures, min("Timestamp") AS First_Seen,
  max("Timestamp") AS Last_Seen
FROM clean_log WHERE Client_IP IS NOT NULL GROUP BY Client_IP
"""
LATEST_MODEL_VERDICTS_SQL = "SELECT * FROM current_verdicts"
ANOMALOUS_REQUESTS_SQL = """
SELECT Seq, Username, Client_IP, Endpoint, HTTP_Status, Response_Time_ms, Failure_Rate_Per_User,
  Requests_Per_User, Requests_Per_IP, Anomaly_Label FROM labelled WHERE Anomaly_Label = -1
"""
ANOMALY_SUMMARY_SQL = """
SELECT count(*) AS total_requests, count(*) FILTER (WHERE Anomaly_Label = 1) AS normal_requests,
  count(*) FILTER (WHERE Anomaly_Label = -1) AS anomalous_requests,
  coalesce(round_even(100.0 * count(*) FILTER (WHERE Anomaly_Label = -1) / nullif(count(*), 0), 2), 0.0)
    AS anomaly_percent
FROM labelled
"""
TOP_ANOMALOUS_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, Username) AS INTEGER) AS rank, Username, anomalies
FROM (SELECT Username, count(*) AS anomalies FROM labelled
      WHERE Anomaly_Label = -1 AND Username IS NOT NULL GROUP BY Username)
ORDER BY anomalies DESC, Username LIMIT 10
"""
ANOMALOUS_ENDPOINTS_SQL = """
SELECT Endpoint, count(*) AS anomalies FROM labelled
WHERE Anomaly_Label = -1 AND Endpoint IS NOT NULL GROUP BY Endpoint
"""
SLOWEST_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Response_Time_ms DESC NULLS LAST, Seq) AS INTEGER) AS rank,
  Seq, Username, Endpoint, Response_Time_ms, Failure_Rate_Per_User, Anomaly_Label
FROM labelled WHERE Anomaly_Label = -1
ORDER BY Response_Time_ms DESC NULLS LAST, Seq LIMIT 10
"""
USER_ANOMALY_CONTEXT_SQL = """
SELECT coalesce(Username, 'unknown') AS Username, count(*) AS user_requests,
  count(*) FILTER (WHERE Anomaly_Label = -1) AS user_anomalies FROM labelled GROUP BY 1
"""
LATENCY_PERCENTILES_SQL = """
SELECT coalesce(quantile_cont(coalesce(Response_Time_ms, 0.0), 0.9), 0.0) AS p90,
  coalesce(quantile_cont(coalesce(Response_Time_ms, 0.0), 0.95), 0.0) AS p95, count(*) AS n_rows
FROM labelled
"""
SCORE_RISK_SQL = "SELECT * FROM risk_scores"
USER_RISK_SUMMARY_SQL = """
SELECT Username, count(*) AS Total_Requests,
  count(*) FILTER (WHERE Anomaly_Label = -1) AS Anomalous_Requests,
  max(Risk_Score) AS Highest_Risk_Score,
  CASE WHEN max(Risk_Score) >= 85 THEN 'Critical Risk' WHEN max(Risk_Score) >= 65 THEN 'High Risk'
       WHEN max(Risk_Score) >= 35 THEN 'Medium Risk' ELSE 'Low Risk' END AS Risk_Category
FROM risk_scores GROUP BY Username
"""
TOP_USER_SUMMARIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Highest_Risk_Score DESC, Username) AS INTEGER) AS rank, *
FROM (""" + USER_RISK_SUMMARY_SQL + """) ORDER BY Highest_Risk_Score DESC, Username LIMIT 10
"""
RISK_KPIS_SQL = """
SELECT count(*) AS total_requests, count(*) FILTER (WHERE Anomaly_Label = -1) AS anomalous_requests,
  coalesce(round_even(100.0 * count(*) FILTER (WHERE Anomaly_Label = -1) / nullif(count(*), 0), 2), 0.0)
    AS anomaly_percent, max(Risk_Score) AS highest_risk_score
FROM risk_scores
"""
RISKY_USER_COUNT_SQL = """
SELECT count(*) FILTER (WHERE m >= 65) AS risky_users
FROM (SELECT Username, max(Risk_Score) AS m FROM risk_scores GROUP BY Username)
"""
RISK_CATEGORIES_PRESENT_SQL = """
SELECT coalesce(string_agg(Risk_Category, ', ' ORDER BY Risk_Category), '') AS categories,
  CAST(count(*) AS INTEGER) AS n_categories
FROM (SELECT DISTINCT Risk_Category FROM risk_scores)
"""
RISK_CATEGORY_DISTRIBUTION_SQL = """
SELECT d.position, d.Risk_Category, count(s.Seq) AS requests
FROM (VALUES (1, 'Low Risk'), (2, 'Medium Risk'), (3, 'High Risk'), (4, 'Critical Risk'))
  AS d(position, Risk_Category)
LEFT JOIN risk_scores s ON s.Risk_Category = d.Risk_Category GROUP BY ALL
"""
TOP_RISKY_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Risk_Score DESC, Username) AS INTEGER) AS rank, Username, Risk_Score
FROM (SELECT Username, max(Risk_Score) AS Risk_Score FROM risk_scores GROUP BY Username)
ORDER BY Risk_Score DESC, Username LIMIT 10
"""
SUSPICIOUS_ENDPOINTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "Count" DESC, Endpoint) AS INTEGER) AS rank, Endpoint, "Count"
FROM (SELECT Endpoint, count(*) AS "Count" FROM risk_scores WHERE Risk_Score >= 65 GROUP BY Endpoint)
ORDER BY "Count" DESC, Endpoint LIMIT 10
"""
ANOMALY_TIMELINE_SQL = """
WITH a AS (SELECT CAST("Timestamp" AS DATE) AS day FROM risk_scores
           WHERE Anomaly_Label = -1 AND "Timestamp" IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM a HAVING count(*) > 0)
SELECT days.day, count(a.day) AS Anomalies FROM days LEFT JOIN a ON a.day = days.day GROUP BY days.day
"""
ACTIVITY_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY Risk_Score DESC, Seq) AS position, Seq,
  strftime("Timestamp", '%Y-%m-%d %H:%M:%S') AS Time, Username, Client_IP, Endpoint, HTTP_Status,
  Anomaly_Label, Risk_Score, Risk_Category, Detection_Reason
FROM risk_scores
"""
IP_RISK_SUMMARY_SQL = """
SELECT Client_IP, count(*) AS Total_Requests,
  count(*) FILTER (WHERE Anomaly_Label = -1) AS Anomalous_Requests,
  count(DISTINCT Username) AS Distinct_Users, max(Risk_Score) AS Highest_Risk_Score,
  CASE WHEN max(Risk_Score) >= 85 THEN 'Critical Risk' WHEN max(Risk_Score) >= 65 THEN 'High Risk'
       WHEN max(Risk_Score) >= 35 THEN 'Medium Risk' ELSE 'Low Risk' END AS Risk_Category,
  avg(Risk_Score) AS Mean_Risk_Score
FROM risk_scores GROUP BY Client_IP
"""
SESSION_RISK_SUMMARY_SQL = """
SELECT Session_ID, count(*) AS requests, count(*) FILTER (WHERE Anomaly_Label = -1) AS anomalies,
  max(Risk_Score) AS highest_risk_score,
  CASE WHEN max(Risk_Score) >= 85 THEN 'Critical Risk' WHEN max(Risk_Score) >= 65 THEN 'High Risk'
       WHEN max(Risk_Score) >= 35 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category,
  count(DISTINCT Username) AS distinct_users, min("Timestamp") AS first_request,
  max("Timestamp") AS last_request
FROM risk_scores WHERE Session_ID IS NOT NULL GROUP BY Session_ID
"""
REQUEST_RATE_PER_MINUTE_SQL = """
SELECT Client_IP, date_trunc('minute', "Timestamp") AS window_start,
  date_trunc('minute', "Timestamp") + INTERVAL 1 MINUTE AS window_end, count(*) AS requests
FROM clean_log WHERE "Timestamp" IS NOT NULL AND Client_IP IS NOT NULL GROUP BY ALL
"""
FAILED_AUTH_FREQUENCY_SQL = """
SELECT Client_IP, time_bucket(INTERVAL 10 MINUTE, "Timestamp") AS window_start,
  time_bucket(INTERVAL 10 MINUTE, "Timestamp") + INTERVAL 10 MINUTE AS window_end,
  count(*) AS failed_logins, count(DISTINCT Username) AS distinct_usernames
FROM clean_log
WHERE "Timestamp" IS NOT NULL AND Client_IP IS NOT NULL AND Endpoint = '/login'
  AND HTTP_Method = 'POST' AND HTTP_Status IN (200, 401, 403)
GROUP BY ALL
"""
INTER_REQUEST_GAPS_SQL = """
SELECT Seq, Username, "Timestamp",
  date_diff('second', lag("Timestamp") OVER (PARTITION BY Username ORDER BY "Timestamp", Seq), "Timestamp")
    AS gap_seconds
FROM clean_log WHERE "Timestamp" IS NOT NULL AND Username IS NOT NULL
"""
SESSION_DURATION_SQL = """
SELECT Session_ID, count(*) AS requests, min("Timestamp") AS first_request, max("Timestamp") AS last_request,
  date_diff('second', min("Timestamp"), max("Timestamp")) AS duration_seconds,
  count(DISTINCT Username) AS distinct_users, count(DISTINCT Endpoint) AS distinct_endpoints
FROM clean_log WHERE Session_ID IS NOT NULL GROUP BY Session_ID
"""
INACTIVITY_SESSIONS_SQL = """
WITH g AS (
  SELECT Username, "Timestamp", Seq,
    CASE WHEN lag("Timestamp") OVER w IS NULL
           OR date_diff('second', lag("Timestamp") OVER w, "Timestamp") > 1800 THEN 1 ELSE 0 END AS s
  FROM clean_log WHERE "Timestamp" IS NOT NULL AND Username IS NOT NULL
  WINDOW w AS (PARTITION BY Username ORDER BY "Timestamp", Seq)),
i AS (SELECT *, sum(s) OVER (PARTITION BY Username ORDER BY "Timestamp", Seq) AS session_index FROM g)
SELECT Username, CAST(session_index AS INTEGER) AS session_index, min("Timestamp") AS session_start,
  max("Timestamp") AS session_end, count(*) AS requests,
  date_diff('second', min("Timestamp"), max("Timestamp")) AS duration_seconds
FROM i GROUP BY Username, session_index
"""
UNUSUAL_CLICK_PATHS_SQL = """
WITH p AS (
  SELECT Session_ID, "Timestamp", Seq, regexp_replace(Endpoint, '[0-9]+', '0', 'g') AS page FROM clean_log
  WHERE "Timestamp" IS NOT NULL AND Session_ID IS NOT NULL AND Endpoint IS NOT NULL),
m AS (
  SELECT *, lag(page) OVER (PARTITION BY Session_ID ORDER BY "Timestamp", Seq) AS before FROM p),
t AS (SELECT * FROM m WHERE before IS NOT NULL),
c AS (
  SELECT before, page, count(DISTINCT Session_ID) / (SELECT count(DISTINCT Session_ID) FROM t) AS share
  FROM t GROUP BY before, page),
o AS (
  SELECT t.*, share, row_number() OVER (PARTITION BY Session_ID ORDER BY share, "Timestamp", Seq) AS place
  FROM t JOIN c USING (before, page))
SELECT Session_ID, count(*) AS steps, avg(-ln(share)) AS unusualness, max(before) FILTER (place = 1) AS rarest_from,
  max(page) FILTER (place = 1) AS rarest_to, min(share) AS rarest_share
FROM o GROUP BY Session_ID
"""
ENDPOINT_REPETITION_SQL = """
SELECT Username, Endpoint, hits, hits / sum(hits) OVER (PARTITION BY Username) AS share,
  CAST(row_number() OVER (PARTITION BY Username ORDER BY hits DESC, Endpoint) AS INTEGER) AS rank
FROM (SELECT Username, Endpoint, count(*) AS hits FROM clean_log
      WHERE Username IS NOT NULL AND Endpoint IS NOT NULL GROUP BY ALL)
"""
TRAFFIC_TREND_SQL = """
WITH d AS (SELECT CAST("Timestamp" AS DATE) AS day, Username, HTTP_Status FROM clean_log
           WHERE "Timestamp" IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM d HAVING count(*) > 0),
per AS (SELECT day, count(*) AS requests, count(DISTINCT Username) AS distinct_users,
          count(*) FILTER (WHERE HTTP_Status >= 400) AS failures FROM d GROUP BY day),
z AS (SELECT days.day, coalesce(requests, 0) AS requests, coalesce(distinct_users, 0) AS distinct_users,
        coalesce(failures, 0) AS failures FROM days LEFT JOIN per USING (day))
SELECT day, requests, requests - lag(requests) OVER (ORDER BY day) AS change,
  avg(requests) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg,
  distinct_users, failures
FROM z
"""
HOURLY_TRAFFIC_HEATMAP_SQL = """
SELECT DayOfWeek, Hour, count(*) AS requests, count(*) FILTER (WHERE IsFailure = 1) AS failures,
  count(DISTINCT Username) AS distinct_users,
  100.0 * count(*) FILTER (WHERE IsFailure = 1) / count(*) AS failure_rate
FROM request_features WHERE "Timestamp" IS NOT NULL GROUP BY ALL
"""
ENDPOINT_LATENCY_PROFILE_SQL = """
SELECT Endpoint, count(*) AS requests, count(*) FILTER (WHERE HTTP_Status >= 400) AS failures,
  avg(Response_Time_ms) AS mean_ms, quantile_cont(Response_Time_ms, 0.5) AS p50_ms,
  quantile_cont(Response_Time_ms, 0.95) AS p95_ms, max(Response_Time_ms) AS max_ms,
  count(DISTINCT Username) AS distinct_users
FROM clean_log WHERE Endpoint IS NOT NULL GROUP BY Endpoint
"""
SENSITIVE_ENDPOINT_PROBES_SQL = """
SELECT Client_IP, count(*) AS probes, count(*) FILTER (WHERE HTTP_Status >= 400) AS failed_probes,
  count(DISTINCT Endpoint) AS distinct_paths, count(DISTINCT Username) AS distinct_users,
  min("Timestamp") AS first_probe, max("Timestamp") AS last_probe
FROM clean_log
WHERE Client_IP IS NOT NULL AND regexp_matches(lower(Endpoint),
  '/admin|/\\.git|/backup|/secrets|/wp-admin|/debug|/config|/env|/phpmyadmin|/cgi-bin|/shell|/setup|/manager|/db')
GROUP BY Client_IP
"""
GATEWAY_PATH_FILTER_AUDIT_SQL = """
WITH r AS (
  SELECT seq, request_id,
    CASE WHEN path IS NULL THEN 'null_path' WHEN path = '' THEN 'empty_path'
         WHEN starts_with(path, '/static/') THEN 'static'
         WHEN starts_with(path, '/favicon.ico') THEN 'favicon'
         WHEN starts_with(path, '/hybridaction/') THEN 'hybridaction' END AS skip
  FROM gateway_requests),
passing AS (SELECT *, min(seq) OVER (PARTITION BY request_id) AS first_seq FROM r WHERE skip IS NULL)
SELECT reason, count(*) AS records FROM (
  SELECT skip AS reason FROM r WHERE skip IS NOT NULL
  UNION ALL
  SELECT CASE WHEN request_id IS NOT NULL AND seq > first_seq THEN 'repeated_request' ELSE 'kept' END
  FROM passing)
GROUP BY reason
"""
INGEST_DAILY_BATCHES_SQL = """
WITH r AS (
  SELECT seq, request_id, CAST(received_at AS DATE) AS received_on,
    path IS NULL OR path = '' OR starts_with(path, '/static/') OR starts_with(path, '/favicon.ico')
      OR starts_with(path, '/hybridaction/') AS skipped
  FROM gateway_requests WHERE received_at IS NOT NULL),
j AS (
  SELECT *, NOT skipped AND request_id IS NOT NULL AND (
      request_id IN (SELECT Request_ID FROM clean_log WHERE Request_ID IS NOT NULL)
      OR rank() OVER (PARTITION BY skipped, request_id ORDER BY received_on, seq) > 1) AS again
  FROM r),
d AS (
  SELECT received_on, count(*) AS received, count(*) FILTER (skipped) AS unlogged, count(*) FILTER (again) AS repeated,
    count(*) FILTER (NOT skipped AND NOT again) AS added
  FROM j GROUP BY received_on)
SELECT *, (SELECT count(*) FROM clean_log) + sum(added) OVER (ORDER BY received_on) AS log_rows FROM d
"""
LATE_ARRIVAL_REPORT_SQL = """
WITH o AS (SELECT *, lag(event_time) OVER (ORDER BY seq) AS prev_time,
             date_diff('microsecond', event_time, received_at) AS lag_us FROM gateway_requests)
SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS records,
  count(*) FILTER (WHERE lag_us > 60000000) AS late_1m,
  count(*) FILTER (WHERE lag_us > 3600000000) AS late_1h,
  max(lag_us) / 1000000.0 AS max_lag_seconds,
  count(*) FILTER (WHERE event_time < prev_time) AS out_of_order
FROM o GROUP BY 1
"""
REQUEST_RATE_SLIDING_SQL = """
WITH w AS (
  SELECT Username, Endpoint,
    date_trunc('minute', "Timestamp") - INTERVAL (k) MINUTE AS window_start
  FROM clean_log, range(5) t(k)
  WHERE "Timestamp" IS NOT NULL AND Username IS NOT NULL)
SELECT Username, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
  count(*) AS requests, count(DISTINCT Endpoint) AS distinct_endpoints
FROM w GROUP BY Username, window_start
"""
INTER_REQUEST_GAP_STATS_SQL = """
SELECT Username, count(*) AS n_gaps, avg(gap_seconds) AS mean_gap, stddev_samp(gap_seconds) AS std_gap,
  min(gap_seconds) AS min_gap, max(gap_seconds) AS max_gap,
  count(*) FILTER (WHERE gap_seconds = 0) AS zero_gaps
FROM (""" + INTER_REQUEST_GAPS_SQL + """) WHERE gap_seconds IS NOT NULL GROUP BY Username
"""
BRUTE_FORCE_LOGIN_SOURCES_SQL = """
SELECT Client_IP, count(*) FILTER (WHERE failed_logins >= 10) AS burst_windows,
  max(failed_logins) AS peak_failed_logins,
  arg_min(window_start, (-failed_logins, window_start)) AS peak_window_start,
  sum(failed_logins) AS total_failed_logins, max(distinct_usernames) AS max_distinct_usernames
FROM (""" + FAILED_AUTH_FREQUENCY_SQL + """) GROUP BY Client_IP HAVING count(*) FILTER (WHERE failed_logins >= 10) > 0
"""
PATTERN_CHANGE_SQL = """
WITH r AS (SELECT Username, CAST("Timestamp" AS DATE) AS day FROM clean_log
           WHERE "Timestamp" IS NOT NULL AND Username IS NOT NULL),
last AS (SELECT max(CAST("Timestamp" AS DATE)) AS last_day FROM clean_log WHERE "Timestamp" IS NOT NULL),
c AS (SELECT Username, day, count(*) AS requests FROM r GROUP BY ALL),
f AS (SELECT Username, min(day) AS first_day FROM c GROUP BY Username),
g AS (SELECT Username, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
      FROM f, last),
d AS (SELECT g.Username, g.day, coalesce(c.requests, 0) AS requests FROM g
      LEFT JOIN c ON c.Username = g.Username AND c.day = g.day),
s AS (SELECT *, avg(requests) OVER w AS m, stddev_samp(requests) OVER w AS sd, count(requests) OVER w AS n
      FROM d WINDOW w AS (PARTITION BY Username ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT Username, day, requests,
  CASE WHEN n >= 1 THEN m END AS baseline_mean, CASE WHEN n >= 2 THEN sd END AS baseline_std,
  CASE WHEN n >= 2 AND sd <> 0 THEN (requests - m) / sd END AS z_score
FROM s
"""
HEAVY_HITTER_CLIENTS_SQL = """
WITH t AS (SELECT count(*) AS n FROM clean_log)
SELECT Client_IP, count(*) AS requests_est, count(*) / any_value(t.n) AS share_est
FROM clean_log, t WHERE Client_IP IS NOT NULL GROUP BY Client_IP
HAVING count(*) >= 0.01 * any_value(t.n)
"""
DESCRIBE_FEATURES_SQL = """
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM (
  SELECT 'Requests_Per_User' AS feature, CAST(Requests_Per_User AS DOUBLE) AS v FROM log_features
  UNION ALL SELECT 'Requests_Per_IP' AS feature, CAST(Requests_Per_IP AS DOUBLE) AS v FROM log_features
  UNION ALL SELECT 'Requests_Per_Session' AS feature, CAST(Requests_Per_Session AS DOUBLE) AS v FROM log_features
  UNION ALL SELECT 'Unique_Endpoints_Per_User' AS feature, CAST(Unique_Endpoints_Per_User AS DOUBLE) AS v FROM log_features
  UNION ALL SELECT 'Failure_Rate_Per_User' AS feature, CAST(Failure_Rate_Per_User AS DOUBLE) AS v FROM log_features
  UNION ALL SELECT 'Average_Response_Time_User' AS feature, CAST(Average_Response_Time_User AS DOUBLE) AS v FROM log_features)
GROUP BY feature
"""
DAILY_RISK_CATEGORY_COUNTS_SQL = """
WITH r AS (SELECT CAST("Timestamp" AS DATE) AS day, Risk_Category FROM risk_scores
           WHERE "Timestamp" IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM r HAVING count(*) > 0),
cats AS (SELECT * FROM (VALUES ('Low Risk'), ('Medium Risk'), ('High Risk'), ('Critical Risk')) v(Risk_Category))
SELECT days.day, cats.Risk_Category, count(r.day) AS requests
FROM days CROSS JOIN cats LEFT JOIN r ON r.day = days.day AND r.Risk_Category = cats.Risk_Category
GROUP BY ALL
"""
RISK_RULE_HITS_SQL = """
WITH t AS (
  SELECT list_filter([
      CASE WHEN pt1 = 40 THEN '1' END,
      CASE WHEN pt2 = 20 THEN '2a' WHEN pt2 = 12 THEN '2b' WHEN pt2 = 6 THEN '2c' END,
      CASE WHEN pt3 = 20 THEN '3' END,
      CASE WHEN pt4 = 10 THEN '4a' WHEN pt4 = 15 THEN '4b' END,
      CASE WHEN pt5 = 10 THEN '5a' WHEN pt5 = 6 THEN '5b' END,
      CASE WHEN pt6 = 10 THEN '6a' WHEN pt6 = 5 THEN '6b' END,
      CASE WHEN pt7 = 10 THEN '7a' WHEN pt7 = 6 THEN '7b' END,
      CASE WHEN pt8 = 8 THEN '8' END], lambda x: x IS NOT NULL) AS fired
  FROM tiers),
e AS (SELECT unnest(fired) AS tier, generate_subscripts(fired, 1) AS pos FROM t),
dim AS (SELECT * FROM (VALUES (0, '1', 40), (1, '2a', 20), (2, '2b', 12), (3, '2c', 6), (4, '3', 20),
          (5, '4a', 10), (6, '4b', 15), (7, '5a', 10), (8, '5b', 6), (9, '6a', 10), (10, '6b', 5),
          (11, '7a', 10), (12, '7b', 6), (13, '8', 8)) v(ord, tier, points))
SELECT dim.tier, CAST(dim.points AS INTEGER) AS points, count(e.tier) AS hits,
  count(e.tier) FILTER (WHERE e.pos <= 4) AS shown
FROM dim LEFT JOIN e ON e.tier = dim.tier GROUP BY dim.tier, dim.points
"""

USER_AGENT_PROFILE_SQL = """
SELECT User_Agent, count(*) AS requests, count(DISTINCT Username) AS distinct_users,
  count(DISTINCT Client_IP) AS distinct_ips, count(*) FILTER (WHERE HTTP_Status >= 400) AS failures,
  100.0 * count(*) FILTER (WHERE HTTP_Status >= 400) / count(*) AS failure_rate,
  count(*) FILTER (WHERE coalesce(regexp_matches(lower(Endpoint),
    '/admin|/\\.git|/backup|/secrets|/wp-admin|/debug|/config|/env|/phpmyadmin|/cgi-bin|/shell|/setup|/manager|/db'),
    false)) AS sensitive_requests,
  min("Timestamp") AS first_seen, max("Timestamp") AS last_seen
FROM clean_log WHERE User_Agent IS NOT NULL GROUP BY User_Agent
"""
FEATURE_MATRIX_SQL = """
SELECT Seq, [coalesce(CAST(Hour AS DOUBLE), 0.0), coalesce(CAST(IsWeekend AS DOUBLE), 0.0),
  coalesce(CAST(HTTP_Method_Encoded AS DOUBLE), 0.0), coalesce(CAST(HTTP_Status AS DOUBLE), 0.0),
  coalesce(Response_Time_ms, 0.0), coalesce(CAST(IsFailure AS DOUBLE), 0.0),
  coalesce(CAST(Requests_Per_User AS DOUBLE), 0.0), coalesce(CAST(Requests_Per_IP AS DOUBLE), 0.0),
  coalesce(CAST(Requests_Per_Session AS DOUBLE), 0.0),
  coalesce(CAST(Unique_Endpoints_Per_User AS DOUBLE), 0.0), coalesce(Failure_Rate_Per_User, 0.0),
  coalesce(Average_Response_Time_User, 0.0)] AS features
FROM log_features
"""
EXPORT_RISK_SCORES_SQL = "SELECT * EXCLUDE (Seq) FROM risk_scores"
UPSERT_ACCESS_LOG_SQL = """
SELECT *, 'existing' AS origin FROM clean_log
UNION ALL
SELECT g.*, 'new' AS origin FROM gateway_log g
WHERE g.Request_ID NOT IN (SELECT Request_ID FROM clean_log WHERE Request_ID IS NOT NULL)
"""
DETECTION_QUALITY_BY_MODEL_VERSION_SQL = """
WITH per_version AS (
  SELECT request_id, model_version, anomaly_label FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, model_version
                                 ORDER BY scored_at DESC, anomaly_label ASC, anomaly_score DESC NULLS LAST) AS rn
    FROM model_verdicts WHERE anomaly_label IS NOT NULL) WHERE rn = 1),
rows AS (SELECT v.model_version, l.is_malicious AS truth, v.anomaly_label = -1 AS predicted
         FROM clean_log c JOIN current_labels l ON c.Session_ID = l.session_id
         JOIN per_version v ON c.Request_ID = v.request_id)
SELECT model_version, count(*) FILTER (WHERE truth AND predicted) AS tp,
  count(*) FILTER (WHERE NOT truth AND predicted) AS fp,
  count(*) FILTER (WHERE truth AND NOT predicted) AS fn,
  count(*) FILTER (WHERE NOT truth AND NOT predicted) AS tn,
  CAST(count(*) FILTER (WHERE truth AND predicted) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE predicted), 0) AS precision,
  CAST(count(*) FILTER (WHERE truth AND predicted) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE truth), 0) AS recall,
  CAST(count(*) FILTER (WHERE NOT truth AND predicted) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE NOT truth), 0) AS false_positive_rate
FROM rows GROUP BY model_version
"""

LOGIN_TAKEOVER_SUSPECTS_SQL = """
WITH logins AS (
  SELECT Seq, Username, "Timestamp" AS ts, Client_IP, HTTP_Status = 302 AS success FROM clean_log
  WHERE "Timestamp" IS NOT NULL AND Username <> 'anonymous' AND Endpoint = '/login' AND HTTP_Method = 'POST'
    AND HTTP_Status IN (200, 302, 401, 403)),
won AS (
  SELECT *, lag((ts, Seq)) OVER (PARTITION BY Username ORDER BY ts, Seq) AS before,
    row_number() OVER (PARTITION BY Username, Client_IP ORDER BY ts, Seq) = 1 AS first_use
  FROM logins WHERE success)
SELECT w.Seq, w.Username, w.ts AS "Timestamp", w.Client_IP, count(*) AS failed_logins,
  count(*) FILTER (WHERE f.Client_IP = w.Client_IP) AS failed_from_same_ip,
  count(DISTINCT f.Client_IP) AS failed_ips, min(f.ts) AS first_failure,
  CASE WHEN w.Client_IP IS NOT NULL THEN w.first_use END AS new_ip
FROM won w JOIN logins f ON NOT f.success AND f.Username = w.Username AND (f.ts, f.Seq) < (w.ts, w.Seq)
  AND (w.before IS NULL OR (f.ts, f.Seq) > w.before)
GROUP BY w.Seq, w.Username, w.ts, w.Client_IP, w.first_use
"""

DETECTOR_THRESHOLD_CURVE_SQL = """
WITH scores AS (
  SELECT request_id, model_version, anomaly_score AS threshold FROM model_verdicts
  WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)
  QUALIFY row_number() OVER (PARTITION BY request_id, model_version ORDER BY scored_at DESC, anomaly_score DESC) = 1),
judged AS (
  SELECT s.model_version, s.threshold, l.is_malicious AS truth
  FROM clean_log c JOIN current_labels l ON c.Session_ID = l.session_id JOIN scores s ON c.Request_ID = s.request_id),
curve AS (
  SELECT t.model_version, t.threshold, count(*) FILTER (WHERE truth AND j.threshold >= t.threshold) AS tp,
    count(*) FILTER (WHERE NOT truth AND j.threshold >= t.threshold) AS fp,
    count(*) FILTER (WHERE truth AND j.threshold < t.threshold) AS fn,
    count(*) FILTER (WHERE NOT truth AND j.threshold < t.threshold) AS tn
  FROM (SELECT DISTINCT model_version, threshold FROM judged) t JOIN judged j ON t.model_version = j.model_version
  GROUP BY ALL)
SELECT *, CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision, CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall,
  CAST(fp AS DOUBLE) / NULLIF(fp + tn, 0) AS false_positive_rate FROM curve
"""

EXPLAIN_ANOMALIES_SQL = """
WITH inputs AS (
  SELECT Seq, Request_ID, unnest(range(1, 13)) AS position, unnest(%s) AS feature, unnest([%s]) AS value FROM log_features),
shares AS (
  SELECT *, cume_dist() OVER (PARTITION BY position ORDER BY value) AS share_at_most,
    cume_dist() OVER (PARTITION BY position ORDER BY value DESC) AS share_at_least FROM inputs)
SELECT Seq, feature, value, share_at_most, share_at_least,
  row_number() OVER (PARTITION BY Seq ORDER BY least(share_at_most, share_at_least), position) AS rank
FROM shares s JOIN current_verdicts v ON s.Request_ID = v.request_id WHERE v.anomaly_label = -1
""" % (MODEL_INPUTS, ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0)" for c in MODEL_INPUTS))

CURRENT_SESSION_LABELS_SQL = "SELECT * FROM current_labels"
DETECTION_QUALITY_SQL = """
SELECT count(*) FILTER (WHERE truth AND predicted) AS tp,
  count(*) FILTER (WHERE NOT truth AND predicted) AS fp,
  count(*) FILTER (WHERE truth AND NOT predicted) AS fn,
  count(*) FILTER (WHERE NOT truth AND NOT predicted) AS tn,
  CAST(count(*) FILTER (WHERE truth AND predicted) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE predicted), 0) AS precision,
  CAST(count(*) FILTER (WHERE truth AND predicted) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE truth), 0) AS recall,
  CAST(count(*) FILTER (WHERE NOT truth AND predicted) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE NOT truth), 0) AS false_positive_rate
FROM (SELECT l.is_malicious AS truth, v.anomaly_label = -1 AS predicted
      FROM clean_log c JOIN current_labels l ON c.Session_ID = l.session_id
      JOIN current_verdicts v ON c.Request_ID = v.request_id)
"""
NORMALIZE_GATEWAY_REQUESTS_SQL = "SELECT * FROM gateway_log"

# name -> (prefix up to which the shared definitions are needed, final statement)
_QUERIES = {
    "unusual_click_paths": ("clean_log", UNUSUAL_CLICK_PATHS_SQL),
    "validate_access_log": ("clean_log", VALIDATE_ACCESS_LOG_SQL),
    "null_counts": ("clean_log", NULL_COUNTS_SQL),
    "time_range": ("clean_log", TIME_RANGE_SQL),
    "preview_rows": ("clean_log", PREVIEW_ROWS_SQL),
    "user_profiles": ("clean_log", USER_PROFILES_SQL),
    "ip_profiles": ("clean_log", IP_PROFILES_SQL),
    "request_rate_per_minute": ("clean_log", REQUEST_RATE_PER_MINUTE_SQL),
    "failed_auth_frequency": ("clean_log", FAILED_AUTH_FREQUENCY_SQL),
    "inter_request_gaps": ("clean_log", INTER_REQUEST_GAPS_SQL),
    "session_duration": ("clean_log", SESSION_DURATION_SQL),
    "inactivity_sessions": ("clean_log", INACTIVITY_SESSIONS_SQL),
    "endpoint_repetition": ("clean_log", ENDPOINT_REPETITION_SQL),
    "traffic_trend": ("clean_log", TRAFFIC_TREND_SQL),
    "endpoint_latency_profile": ("clean_log", ENDPOINT_LATENCY_PROFILE_SQL),
    "sensitive_endpoint_probes": ("clean_log", SENSITIVE_ENDPOINT_PROBES_SQL),
    "user_agent_profile": ("clean_log", USER_AGENT_PROFILE_SQL),
    "request_rate_sliding": ("clean_log", REQUEST_RATE_SLIDING_SQL),
    "inter_request_gap_stats": ("clean_log", INTER_REQUEST_GAP_STATS_SQL),
    "brute_force_login_sources": ("clean_log", BRUTE_FORCE_LOGIN_SOURCES_SQL),
    "pattern_change": ("clean_log", PATTERN_CHANGE_SQL),
    "heavy_hitter_clients": ("clean_log", HEAVY_HITTER_CLIENTS_SQL),
    "login_takeover_suspects": ("clean_log", LOGIN_TAKEOVER_SUSPECTS_SQL),
    "describe_features": ("log_features", DESCRIBE_FEATURES_SQL),
    "daily_risk_category_counts": ("risk_scores", DAILY_RISK_CATEGORY_COUNTS_SQL),
    "risk_rule_hits": ("risk_scores", RISK_RULE_HITS_SQL),
    "request_features": ("log_features", REQUEST_FEATURES_SQL),
    "feature_matrix": ("log_features", FEATURE_MATRIX_SQL),
    "export_risk_scores": ("risk_scores", EXPORT_RISK_SCORES_SQL),
    "entity_features": ("log_features", ENTITY_FEATURES_SQL),
    "value_counts": ("log_features", VALUE_COUNTS_SQL),
    "hourly_traffic_heatmap": ("log_features", HOURLY_TRAFFIC_HEATMAP_SQL),
    "latest_model_verdicts": ("current_verdicts", LATEST_MODEL_VERDICTS_SQL),
    "anomalous_requests": ("current_verdicts", ANOMALOUS_REQUESTS_SQL),
    "anomaly_summary": ("current_verdicts", ANOMALY_SUMMARY_SQL),
    "top_anomalous_users": ("current_verdicts", TOP_ANOMALOUS_USERS_SQL),
    "anomalous_endpoints": ("current_verdicts", ANOMALOUS_ENDPOINTS_SQL),
    "slowest_anomalies": ("current_verdicts", SLOWEST_ANOMALIES_SQL),
    "user_anomaly_context": ("current_verdicts", USER_ANOMALY_CONTEXT_SQL),
    "latency_percentiles": ("current_verdicts", LATENCY_PERCENTILES_SQL),
    "score_risk": ("risk_scores", SCORE_RISK_SQL),
    "user_risk_summary": ("risk_scores", USER_RISK_SUMMARY_SQL),
    "top_user_summaries": ("risk_scores", TOP_USER_SUMMARIES_SQL),
    "risk_kpis": ("risk_scores", RISK_KPIS_SQL),
    "risky_user_count": ("risk_scores", RISKY_USER_COUNT_SQL),
    "risk_categories_present": ("risk_scores", RISK_CATEGORIES_PRESENT_SQL),
    "risk_category_distribution": ("risk_scores", RISK_CATEGORY_DISTRIBUTION_SQL),
    "top_risky_users": ("risk_scores", TOP_RISKY_USERS_SQL),
    "suspicious_endpoints": ("risk_scores", SUSPICIOUS_ENDPOINTS_SQL),
    "anomaly_timeline": ("risk_scores", ANOMALY_TIMELINE_SQL),
    "activity_table": ("risk_scores", ACTIVITY_TABLE_SQL),
    "ip_risk_summary": ("risk_scores", IP_RISK_SUMMARY_SQL),
    "session_risk_summary": ("risk_scores", SESSION_RISK_SUMMARY_SQL),
}

def _defs(names: list[str]) -> str:
    if not names:
        return ""
    parts = []
    for name in names:
        text = (_SQL_DIR / f"{name}.sql").read_text()
        parts.append("\n".join(line for line in text.splitlines() if not line.startswith("--")))
    return "WITH " + ",\n".join(parts) + "\n"


# Statements over other definitions than the clean-log chain.
_OTHER = {
    "current_session_labels": (["current_labels"], CURRENT_SESSION_LABELS_SQL),
    "detection_quality": (_CHAIN[:3] + ["current_labels"], DETECTION_QUALITY_SQL),
    "normalize_gateway_requests": (["gateway_log"], NORMALIZE_GATEWAY_REQUESTS_SQL),
    "gateway_path_filter_audit": ([], GATEWAY_PATH_FILTER_AUDIT_SQL),
    "ingest_daily_batches": (["clean_log"], INGEST_DAILY_BATCHES_SQL),
    "late_arrival_report": ([], LATE_ARRIVAL_REPORT_SQL),
    "upsert_access_log": (["clean_log", "gateway_log"], UPSERT_ACCESS_LOG_SQL),
    "detector_threshold_curve": (["clean_log", "current_labels"], DETECTOR_THRESHOLD_CURVE_SQL),
    "detection_quality_by_model_version": (["clean_log", "current_labels"],
                                           DETECTION_QUALITY_BY_MODEL_VERSION_SQL),
}


def reference_sql() -> dict[str, str]:
    """Complete DuckDB statements by job name."""
    out = {name: _compose(_with(prefix), stmt) for name, (prefix, stmt) in _QUERIES.items()}
    out.update({name: _compose(_defs(defs), stmt) for name, (defs, stmt) in _OTHER.items()})
    return out


def _compose(definitions: str, statement: str) -> str:
    """Prepend shared definitions, merging a statement's own WITH list into them."""
    body = statement.strip()
    if not definitions:
        return body
    if body.upper().startswith("WITH "):
        return definitions.rstrip() + ",\n" + body[5:]
    return definitions + body

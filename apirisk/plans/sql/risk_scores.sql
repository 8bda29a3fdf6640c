-- S: labelled rows filled, with per-user context, latency percentiles and the rule tiers.
filled AS (
  SELECT Seq, "Timestamp", coalesce(Username, 'unknown') AS Username,
    coalesce(Client_IP, 'unknown') AS Client_IP, coalesce(Endpoint, '') AS Endpoint, HTTP_Method,
    coalesce(HTTP_Status, 0) AS HTTP_Status, coalesce(Response_Time_ms, 0.0) AS Response_Time_ms,
    User_Agent, Session_ID, Request_ID, Hour, DayOfWeek, IsWeekend, IsSuccess, IsFailure,
    HTTP_Method_Encoded, coalesce(Requests_Per_User, 0) AS Requests_Per_User,
    coalesce(Requests_Per_IP, 0) AS Requests_Per_IP,
    coalesce(Requests_Per_Session, 0) AS Requests_Per_Session,
    coalesce(Unique_Endpoints_Per_User, 0) AS Unique_Endpoints_Per_User,
    coalesce(Failure_Rate_Per_User, 0.0) AS Failure_Rate_Per_User,
    coalesce(Average_Response_Time_User, 0.0) AS Average_Response_Time_User, Anomaly_Label
  FROM labelled
),
user_context AS (SELECT Username, count(*) AS user_requests,
                   count(*) FILTER (WHERE Anomaly_Label = -1) AS user_anomalies
                 FROM filled GROUP BY Username),
latency_cut AS (SELECT coalesce(quantile_cont(Response_Time_ms, 0.9), 0.0) AS p90,
                       coalesce(quantile_cont(Response_Time_ms, 0.95), 0.0) AS p95 FROM filled),
tiers AS (
  SELECT f.*,
    CASE WHEN Anomaly_Label = -1 THEN 40 ELSE 0 END AS pt1,
    CASE WHEN Anomaly_Label = -1 THEN 'Isolation Forest flagged this request as anomalous' END AS r1,
    CASE WHEN c.user_anomalies >= 3 THEN 20 WHEN c.user_anomalies = 2 THEN 12
         WHEN c.user_anomalies = 1 THEN 6 ELSE 0 END AS pt2,
    CASE WHEN c.user_anomalies >= 3 THEN 'Multiple anomalous requests from this user'
         WHEN c.user_anomalies = 2 THEN 'Repeated suspicious activity from this user'
         WHEN c.user_anomalies = 1 THEN 'One suspicious request was linked to this user' END AS r2,
    CASE WHEN regexp_matches(lower(Endpoint),
      '/admin|/\.git|/backup|/secrets|/wp-admin|/debug|/config|/env|/phpmyadmin|/cgi-bin|/shell|/setup|/manager|/db')
      THEN 20 ELSE 0 END AS pt3,
    CASE WHEN regexp_matches(lower(Endpoint),
      '/admin|/\.git|/backup|/secrets|/wp-admin|/debug|/config|/env|/phpmyadmin|/cgi-bin|/shell|/setup|/manager|/db')
      THEN 'Accessed sensitive endpoint ' || Endpoint END AS r3,
    CASE WHEN HTTP_Status IN (400, 401, 403, 404, 405) THEN 10
         WHEN HTTP_Status BETWEEN 500 AND 599 THEN 15 ELSE 0 END AS pt4,
    CASE WHEN HTTP_Status IN (400, 401, 403, 404, 405) THEN 'Received a client-side failure status'
         WHEN HTTP_Status BETWEEN 500 AND 599 THEN 'Received a server-side failure status' END AS r4,
    CASE WHEN c.user_requests >= 80 THEN 10 WHEN c.user_requests >= 40 THEN 6 ELSE 0 END AS pt5,
    CASE WHEN c.user_requests >= 80 THEN 'High request volume from this user'
         WHEN c.user_requests >= 40 THEN 'Elevated request volume from this user' END AS r5,
    CASE WHEN Response_Time_ms >= p.p95 THEN 10 WHEN Response_Time_ms >= p.p90 THEN 5 ELSE 0 END AS pt6,
    CASE WHEN Response_Time_ms >= p.p95 THEN 'Response time was unusually high'
         WHEN Response_Time_ms >= p.p90 THEN 'Response time was above normal range' END AS r6,
    CASE WHEN Failure_Rate_Per_User >= 50 THEN 10 WHEN Failure_Rate_Per_User >= 25 THEN 6 ELSE 0 END AS pt7,
    CASE WHEN Failure_Rate_Per_User >= 50 THEN 'User has a high failure rate'
         WHEN Failure_Rate_Per_User >= 25 THEN 'User is showing elevated failure behavior' END AS r7,
    CASE WHEN Requests_Per_IP >= 100 OR Requests_Per_Session >= 40 OR Unique_Endpoints_Per_User >= 20
         THEN 8 ELSE 0 END AS pt8,
    CASE WHEN Requests_Per_IP >= 100 OR Requests_Per_Session >= 40 OR Unique_Endpoints_Per_User >= 20
         THEN 'Suspicious request pattern detected' END AS r8
  FROM filled f JOIN user_context c ON f.Username = c.Username CROSS JOIN latency_cut p
),
risk_scores AS (
  SELECT * EXCLUDE (pt1, pt2, pt3, pt4, pt5, pt6, pt7, pt8, r1, r2, r3, r4, r5, r6, r7, r8, reasons),
    CASE WHEN Risk_Score >= 85 THEN 'Critical Risk' WHEN Risk_Score >= 65 THEN 'High Risk'
         WHEN Risk_Score >= 35 THEN 'Medium Risk' ELSE 'Low Risk' END AS Risk_Category,
    CASE WHEN len(reasons) = 0 THEN 'No strong suspicious signals'
         ELSE array_to_string(reasons[1:4], '; ') END AS Detection_Reason
  FROM (
    SELECT *, CAST(least(100, greatest(0, pt1 + pt2 + pt3 + pt4 + pt5 + pt6 + pt7 + pt8)) AS INTEGER) AS Risk_Score,
      list_filter([r1, r2, r3, r4, r5, r6, r7, r8], lambda x: x IS NOT NULL) AS reasons
    FROM tiers)
)

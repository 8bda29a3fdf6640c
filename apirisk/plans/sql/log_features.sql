-- E: the clean log with request features and whole-log entity features.
request_features AS (
  SELECT *, hour("Timestamp") AS Hour, dayname("Timestamp") AS DayOfWeek,
    CASE WHEN isodow("Timestamp") IN (6, 7) THEN 1 ELSE 0 END AS IsWeekend,
    CASE WHEN HTTP_Status BETWEEN 200 AND 399 THEN 1 ELSE 0 END AS IsSuccess,
    CASE WHEN HTTP_Status >= 400 THEN 1 ELSE 0 END AS IsFailure,
    CASE WHEN HTTP_Method = 'GET' THEN 0 WHEN HTTP_Method = 'POST' THEN 1 ELSE -1 END AS HTTP_Method_Encoded
  FROM clean_log
),
user_stats AS (
  SELECT Username, count(*) AS Requests_Per_User, count(DISTINCT Endpoint) AS Unique_Endpoints_Per_User,
    avg(CASE WHEN HTTP_Status >= 400 THEN 1 ELSE 0 END) * 100 AS Failure_Rate_Per_User,
    avg(Response_Time_ms) AS Average_Response_Time_User
  FROM clean_log WHERE Username IS NOT NULL GROUP BY Username
),
ip_stats AS (SELECT Client_IP, count(*) AS Requests_Per_IP FROM clean_log
             WHERE Client_IP IS NOT NULL GROUP BY Client_IP),
session_stats AS (SELECT Session_ID, count(*) AS Requests_Per_Session FROM clean_log
                  WHERE Session_ID IS NOT NULL GROUP BY Session_ID),
log_features AS (
  SELECT r.*, u.Requests_Per_User, i.Requests_Per_IP, s.Requests_Per_Session,
    u.Unique_Endpoints_Per_User, u.Failure_Rate_Per_User, u.Average_Response_Time_User
  FROM request_features r
  LEFT JOIN user_stats u ON r.Username = u.Username
  LEFT JOIN ip_stats i ON r.Client_IP = i.Client_IP
  LEFT JOIN session_stats s ON r.Session_ID = s.Session_ID
)

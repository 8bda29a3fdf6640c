-- L: the clean access log (header lines and repeated request ids removed, text typed).
clean_log AS (
  SELECT Seq,
    CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(Timestamp AS TIMESTAMP) END AS "Timestamp",
    NULLIF(Username, '') AS Username, NULLIF(Client_IP, '') AS Client_IP,
    NULLIF(Endpoint, '') AS Endpoint, NULLIF(HTTP_Method, '') AS HTTP_Method,
    CASE WHEN regexp_full_match(HTTP_Status, '[0-9]+') THEN TRY_CAST(HTTP_Status AS INTEGER) END AS HTTP_Status,
    CASE WHEN regexp_full_match(Response_Time_ms, '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(Response_Time_ms AS DOUBLE) END AS Response_Time_ms,
    NULLIF(User_Agent, '') AS User_Agent, NULLIF(Session_ID, '') AS Session_ID,
    NULLIF(Request_ID, '') AS Request_ID
  FROM (
    SELECT *, CASE WHEN Request_ID IS NULL THEN 1
                   ELSE row_number() OVER (PARTITION BY Request_ID ORDER BY Seq) END AS rn
    FROM access_log
    WHERE NOT (coalesce(Timestamp = 'Timestamp', false) AND coalesce(Username = 'Username', false)
      AND coalesce(Client_IP = 'Client_IP', false) AND coalesce(Endpoint = 'Endpoint', false)
      AND coalesce(HTTP_Method = 'HTTP_Method', false) AND coalesce(HTTP_Status = 'HTTP_Status', false)
      AND coalesce(Response_Time_ms = 'Response_Time_ms', false)
      AND coalesce(User_Agent = 'User_Agent', false) AND coalesce(Session_ID = 'Session_ID', false)
      AND coalesce(Request_ID = 'Request_ID', false))
  ) WHERE rn = 1
)

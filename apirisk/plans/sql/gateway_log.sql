-- The access log of the gateway records: loggable paths, first record per request id, logging rules.
gateway_kept AS (
  SELECT * FROM gateway_requests
  WHERE path IS NOT NULL AND path <> '' AND NOT starts_with(path, '/static/')
    AND NOT starts_with(path, '/favicon.ico') AND NOT starts_with(path, '/hybridaction/')
),
gateway_first AS (
  SELECT * FROM gateway_kept
  WHERE request_id IS NULL
     OR seq = (SELECT min(k2.seq) FROM gateway_kept k2 WHERE k2.request_id = gateway_kept.request_id)
),
gateway_headers AS (
  SELECT *,
    NULLIF(list_filter(headers, lambda h: lower(h.name) = 'x-user')[1].value, '') AS h_user,
    NULLIF(list_filter(headers, lambda h: lower(h.name) = 'x-forwarded-for')[1].value, '') AS h_xff,
    NULLIF(list_filter(headers, lambda h: lower(h.name) = 'x-session-id')[1].value, '') AS h_sess,
    list_filter(headers, lambda h: lower(h.name) = 'user-agent')[1].value AS h_agent
  FROM gateway_first
),
gateway_uuid AS (
  SELECT *,
    coalesce(regexp_full_match(replace(regexp_replace(replace(replace(cookie_session_id, 'urn:', ''),
      'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', ''), '[0-9a-fA-F]{32}'), false) AS cookie_ok,
    coalesce(regexp_full_match(replace(regexp_replace(replace(replace(h_sess, 'urn:', ''),
      'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', ''), '[0-9a-fA-F]{32}'), false) AS sess_ok,
    sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(h_sess)) AS sess_sha,
    sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
         || encode('apirisk-session:' || coalesce(request_id, CAST(seq AS VARCHAR)))) AS own_sess_sha,
    sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
         || encode('apirisk-request:' || CAST(seq AS VARCHAR))) AS own_req_sha
  FROM gateway_headers
),
gateway_names AS (
  SELECT *, list_transform([sess_sha, own_sess_sha, own_req_sha], lambda h:
      substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
      || lower(printf('%x', 8 + (('0x' || substr(h, 17, 1))::INTEGER & 3)))
      || substr(h, 18, 3) || '-' || substr(h, 21, 12)) AS v5
  FROM gateway_uuid
),
gateway_log AS (
  SELECT seq AS Seq, date_trunc('second', event_time) AS "Timestamp",
    coalesce(NULLIF(session_user, ''), h_user, 'anonymous') AS Username,
    CASE WHEN h_xff IS NOT NULL THEN regexp_replace(split_part(h_xff, ',', 1), '^\s+|\s+$', '', 'g')
         ELSE coalesce(NULLIF(remote_addr, ''), 'unknown') END AS Client_IP,
    path AS Endpoint, method AS HTTP_Method, status AS HTTP_Status,
    coalesce(round_even(elapsed_ms, 2), 0.0) AS Response_Time_ms,
    coalesce(h_agent, 'unknown') AS User_Agent,
    CASE WHEN NULLIF(session_user, '') IS NOT NULL AND cookie_ok THEN cookie_session_id
         WHEN h_sess IS NOT NULL AND sess_ok THEN h_sess
         WHEN h_sess IS NOT NULL THEN v5[1]
         WHEN cookie_ok THEN cookie_session_id
         ELSE v5[2] END AS Session_ID,
    coalesce(request_id, v5[3]) AS Request_ID
  FROM gateway_names
)

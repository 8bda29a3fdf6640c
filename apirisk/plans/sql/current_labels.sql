-- The current, normalised label per session id.
distinct_labels AS (SELECT DISTINCT * FROM session_labels),
normalised_labels AS (
  SELECT *, lower(regexp_replace(persona, '^\s+|\s+$', '', 'g')) AS p,
    count(*) OVER (PARTITION BY session_id) AS n_labels
  FROM distinct_labels
),
current_labels AS (
  SELECT session_id, p AS persona, source, labeled_at, p = 'malicious' AS is_malicious, n_labels
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY labeled_at DESC,
          CASE WHEN p = 'malicious' THEN 0 ELSE 1 END, p, source) AS rn
        FROM normalised_labels)
  WHERE rn = 1
)

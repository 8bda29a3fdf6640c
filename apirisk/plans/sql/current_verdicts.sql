-- V: one current verdict per request id; A: log rows with a verdict.
distinct_verdicts AS (SELECT DISTINCT * FROM model_verdicts WHERE anomaly_label IS NOT NULL),
current_verdicts AS (
  SELECT request_id, model_version, scored_at, anomaly_score, anomaly_label, n_verdicts FROM (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_verdicts,
      row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC, model_version DESC,
                         anomaly_label ASC, anomaly_score DESC NULLS LAST) AS rn
    FROM distinct_verdicts) WHERE rn = 1
),
labelled AS (
  SELECT f.*, v.anomaly_label AS Anomaly_Label
  FROM log_features f JOIN current_verdicts v ON f.Request_ID = v.request_id
)

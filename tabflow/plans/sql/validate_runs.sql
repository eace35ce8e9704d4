-- Runs whose latest roc_auc is strictly above 0.75.
WITH latest AS (
  SELECT run_uuid, key, value, step, timestamp, n_points FROM (
    SELECT *, row_number() OVER (PARTITION BY run_uuid, key ORDER BY step DESC, timestamp DESC, value DESC) AS rn,
      count(*) OVER (PARTITION BY run_uuid, key) AS n_points
    FROM metrics
  ) WHERE rn = 1
)
SELECT r.run_uuid, CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS roc_auc,
  coalesce(CASE WHEN isnan(l.value) THEN NULL ELSE l.value END > 0.75, false) AS passed
FROM runs r LEFT JOIN latest l ON l.run_uuid = r.run_uuid AND l.key = 'roc_auc'

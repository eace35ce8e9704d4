-- Each experiment's best active run by latest roc_auc.
WITH latest AS (
  SELECT run_uuid, key, value, step, timestamp, n_points FROM (
    SELECT *, row_number() OVER (PARTITION BY run_uuid, key ORDER BY step DESC, timestamp DESC, value DESC) AS rn,
      count(*) OVER (PARTITION BY run_uuid, key) AS n_points
    FROM metrics
  ) WHERE rn = 1
),
j AS (
  SELECT r.experiment_id, r.run_uuid, r.start_time,
    CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS metric_value
  FROM runs r LEFT JOIN latest l ON l.run_uuid = r.run_uuid AND l.key = 'roc_auc'
  WHERE r.lifecycle_stage = 'active'
)
SELECT experiment_id, run_uuid, metric_value FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY metric_value DESC NULLS LAST, start_time DESC, run_uuid) AS rn
  FROM j
) WHERE rn = 1

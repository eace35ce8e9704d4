-- Active FINISHED runs of churn_xgboost, best first by latest roc_auc.
WITH latest AS (
  SELECT run_uuid, key, value, step, timestamp, n_points FROM (
    SELECT *, row_number() OVER (PARTITION BY run_uuid, key ORDER BY step DESC, timestamp DESC, value DESC) AS rn,
      count(*) OVER (PARTITION BY run_uuid, key) AS n_points
    FROM metrics
  ) WHERE rn = 1
),
chosen AS (
  SELECT r.* FROM runs r
  WHERE r.experiment_id IN (SELECT experiment_id FROM experiments WHERE name = 'churn_xgboost')
    AND r.lifecycle_stage = 'active' AND r.status = 'FINISHED'
),
j AS (
  SELECT c.run_uuid, c.run_name, c.status, c.start_time, l.value AS metric_value
  FROM chosen c LEFT JOIN latest l ON l.run_uuid = c.run_uuid AND l.key = 'roc_auc'
)
SELECT CAST(row_number() OVER (ORDER BY (metric_value IS NULL OR isnan(metric_value)),
    CASE WHEN NOT isnan(metric_value) THEN metric_value END DESC, start_time DESC, run_uuid) AS INTEGER) AS rank,
  run_uuid, run_name, status, start_time, metric_value
FROM j

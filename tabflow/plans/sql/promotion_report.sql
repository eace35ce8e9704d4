-- Gated promotion outcome for the three default (experiment, model) pairs.
WITH latest AS (
  SELECT run_uuid, key, value, step, timestamp, n_points FROM (
    SELECT *, row_number() OVER (PARTITION BY run_uuid, key ORDER BY step DESC, timestamp DESC, value DESC) AS rn,
      count(*) OVER (PARTITION BY run_uuid, key) AS n_points
    FROM metrics
  ) WHERE rn = 1
),
pairs AS (
  SELECT * FROM (VALUES ('churn_logistic_regression', 'churn_logistic_regression'),
                        ('churn_random_forest', 'churn_random_forest'),
                        ('churn_xgboost', 'churn_xgboost')) AS t(experiment_name, model_name)
),
cand AS (
  SELECT e.name AS experiment_name, r.run_uuid, r.start_time,
    CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS roc_auc
  FROM experiments e JOIN runs r ON r.experiment_id = e.experiment_id AND r.lifecycle_stage = 'active'
  LEFT JOIN latest l ON l.run_uuid = r.run_uuid AND l.key = 'roc_auc'
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY roc_auc DESC NULLS LAST, start_time DESC, run_uuid) AS rn
    FROM cand
  ) WHERE rn = 1
),
top AS (SELECT name, max(version) AS top FROM model_versions GROUP BY name)
SELECT p.model_name, p.experiment_name,
  CASE WHEN p.experiment_name NOT IN (SELECT name FROM experiments) THEN 'ERROR: NO EXPERIMENT'
       WHEN b.run_uuid IS NULL THEN 'ERROR: NO RUNS'
       WHEN b.roc_auc > 0.75 THEN 'SUCCESS' ELSE 'FAILED VALIDATION' END AS outcome,
  CAST(CASE WHEN b.run_uuid IS NOT NULL THEN coalesce(t.top, 0) + 1 END AS INTEGER) AS version,
  b.run_uuid, b.roc_auc
FROM pairs p LEFT JOIN best b USING (experiment_name) LEFT JOIN top t ON t.name = p.model_name

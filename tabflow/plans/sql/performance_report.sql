-- Maximum of five metrics per run with metrics, numbered by experiment name and run.
WITH piv AS (
  SELECT run_uuid,
    max(value) FILTER (WHERE key = 'accuracy') AS accuracy,
    max(value) FILTER (WHERE key = 'precision') AS precision,
    max(value) FILTER (WHERE key = 'recall') AS recall,
    max(value) FILTER (WHERE key = 'f1') AS f1,
    max(value) FILTER (WHERE key = 'roc_auc') AS roc_auc
  FROM metrics GROUP BY run_uuid
),
j AS (
  SELECT e.name AS experiment_name, piv.*
  FROM piv JOIN runs r USING (run_uuid) JOIN experiments e ON e.experiment_id = r.experiment_id
)
SELECT row_number() OVER (ORDER BY experiment_name, run_uuid) - 1 AS position,
  experiment_name, run_uuid, accuracy, precision, recall, f1, roc_auc
FROM j

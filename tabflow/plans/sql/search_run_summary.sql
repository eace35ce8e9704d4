-- Per search parent: trial counts and the best trial by latest mean_cv_auc.
WITH latest AS (
  SELECT run_uuid, key, value, step, timestamp, n_points FROM (
    SELECT *, row_number() OVER (PARTITION BY run_uuid, key ORDER BY step DESC, timestamp DESC, value DESC) AS rn,
      count(*) OVER (PARTITION BY run_uuid, key) AS n_points
    FROM metrics
  ) WHERE rn = 1
),
trials AS (SELECT run_uuid, value AS parent_run_uuid FROM tags WHERE key = 'mlflow.parentRunId'),
j AS (
  SELECT t.parent_run_uuid, t.run_uuid, r.status, r.start_time,
    CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS v
  FROM trials t LEFT JOIN runs r USING (run_uuid)
  LEFT JOIN latest l ON l.run_uuid = t.run_uuid AND l.key = 'mean_cv_auc'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parent_run_uuid ORDER BY v DESC NULLS LAST, start_time NULLS LAST, run_uuid) AS rn
  FROM j
)
SELECT parent_run_uuid, count(*) AS n_trials, count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
  max(run_uuid) FILTER (WHERE rn = 1) AS best_trial, max(v) FILTER (WHERE rn = 1) AS best_mean_cv_auc
FROM ranked GROUP BY parent_run_uuid

-- Decision, label and percent per logged prediction.
WITH p AS (SELECT DISTINCT prediction_id, model_name, probability FROM prediction_log),
u AS (SELECT *, probability IS NOT NULL AND NOT isnan(probability) AS usable FROM p)
SELECT prediction_id, model_name, probability,
  CAST(CASE WHEN usable THEN (CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END) END AS INTEGER) AS prediction,
  CASE WHEN usable THEN (CASE WHEN probability >= 0.5 THEN 'Likely to Churn' ELSE 'Likely to Stay' END) END AS label,
  CASE WHEN usable THEN 100.0 * probability END AS percent
FROM u

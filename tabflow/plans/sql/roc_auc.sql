-- Exact ROC AUC per model (Mann-Whitney with average ranks), versions pooled.
WITH preds AS (
  SELECT DISTINCT * FROM prediction_log
  WHERE probability IS NOT NULL AND NOT isnan(probability)
),
answers AS (
  SELECT customer_id, observed_at,
    CASE lower(trim(churned)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
  FROM outcomes
),
labels AS (
  SELECT customer_id, label FROM (
    SELECT customer_id, label, row_number() OVER (PARTITION BY customer_id ORDER BY observed_at DESC, label DESC) AS rn
    FROM answers WHERE label IS NOT NULL
  ) WHERE rn = 1
),
labelled AS (
  SELECT p.*, l.label FROM preds p JOIN labels l USING (customer_id)
),
ranked AS (
  SELECT model_name, label,
    rank() OVER (PARTITION BY model_name ORDER BY probability)
      + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2.0 AS avg_rank
  FROM labelled
),
auc AS (
  SELECT model_name, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
    CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
      (sum(avg_rank) FILTER (WHERE label = 1)
        - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
      / (CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) * count(*) FILTER (WHERE label = 0))
    END AS roc_auc
  FROM ranked GROUP BY model_name
)
SELECT model_name, n_pos, n_neg, roc_auc FROM auc

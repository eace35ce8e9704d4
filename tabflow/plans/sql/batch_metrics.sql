-- Metrics per consecutive 100 labelled predictions of each model version in time order.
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
batched AS (
  SELECT *, (row_number() OVER (PARTITION BY model_name, model_version ORDER BY predicted_at, prediction_id) - 1) // 100 AS batch_id
  FROM labelled
),
ranked AS (
  SELECT model_name, model_version, batch_id, label,
    rank() OVER (PARTITION BY model_name, model_version, batch_id ORDER BY probability)
      + (count(*) OVER (PARTITION BY model_name, model_version, batch_id, probability) - 1) / 2.0 AS avg_rank
  FROM batched
),
auc AS (
  SELECT model_name, model_version, batch_id,
    CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
      (sum(avg_rank) FILTER (WHERE label = 1)
        - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
      / (CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) * count(*) FILTER (WHERE label = 0))
    END AS roc_auc
  FROM ranked GROUP BY ALL
),
c AS (
  SELECT model_name, model_version, batch_id, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos,
    count(*) FILTER (WHERE label = 1 AND probability >= 0.5) AS tp,
    count(*) FILTER (WHERE label = 0 AND probability >= 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND probability < 0.5) AS fn,
    count(*) FILTER (WHERE label = 0 AND probability < 0.5) AS tn, min(predicted_at) AS first_at, max(predicted_at) AS last_at
  FROM batched GROUP BY model_name, model_version, batch_id
)
SELECT c.model_name, c.model_version, CAST(c.batch_id AS BIGINT) AS batch_id, n, first_at, last_at, auc.roc_auc,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c JOIN auc USING (model_name, model_version, batch_id)

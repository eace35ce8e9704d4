-- Each name's highest Production version with its prediction-log quality.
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
  SELECT model_name, model_version, label,
    rank() OVER (PARTITION BY model_name, model_version ORDER BY probability)
      + (count(*) OVER (PARTITION BY model_name, model_version, probability) - 1) / 2.0 AS avg_rank
  FROM labelled
),
auc AS (
  SELECT model_name, model_version, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
    CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
      (sum(avg_rank) FILTER (WHERE label = 1)
        - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
      / (CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) * count(*) FILTER (WHERE label = 0))
    END AS roc_auc
  FROM ranked GROUP BY model_name, model_version
),
c AS (SELECT model_name, model_version, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos,
    count(*) FILTER (WHERE label = 1 AND probability >= 0.5) AS tp,
    count(*) FILTER (WHERE label = 0 AND probability >= 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND probability < 0.5) AS fn,
    count(*) FILTER (WHERE label = 0 AND probability < 0.5) AS tn FROM labelled GROUP BY model_name, model_version),
q AS (
  SELECT c.model_name, c.model_version, n, CASE WHEN n = 0 THEN 0.0 ELSE CAST(tp + tn AS DOUBLE) / n END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1, auc.roc_auc
  FROM c JOIN auc USING (model_name, model_version)
),
champ AS (SELECT name, max(version) AS version FROM model_versions WHERE current_stage = 'Production' GROUP BY name)
SELECT champ.name, champ.version, coalesce(q.n, 0) AS n, q.accuracy, q.precision, q.recall, q.f1, q.roc_auc
FROM champ LEFT JOIN q ON q.model_name = champ.name AND q.model_version = champ.version

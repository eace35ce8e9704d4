-- Mean of the last ten rows against the first ten, per series and metric.
WITH prev AS (
  SELECT a.log_path, a.line_no, a.line, b.line AS prev_line
  FROM monitor_log a LEFT JOIN monitor_log b ON b.log_path = a.log_path AND b.line_no = a.line_no - 1
),
fresh AS (SELECT * FROM prev WHERE prev_line IS NULL OR prev_line <> line),
js AS (
  SELECT log_path, line_no,
    CASE WHEN json_valid(regexp_replace(line, '(^|[^A-Za-z"])NaN([^A-Za-z"]|$)', '\1null\2', 'g'))
      THEN CAST(regexp_replace(line, '(^|[^A-Za-z"])NaN([^A-Za-z"]|$)', '\1null\2', 'g') AS JSON) END AS j
  FROM fresh
),
objs AS (
  SELECT log_path, line_no, j, trim(j ->> 'timestamp') AS ts FROM js WHERE json_type(j) = 'OBJECT'
),
typed AS (
  SELECT log_path, line_no,
    coalesce(j ->> 'model_name', log_path) AS series,
    TRY_CAST(j ->> 'batch_id' AS BIGINT) AS line_batch,
    TRY_CAST(replace(ts, ' ', 'T') AS TIMESTAMP) AS logged_at,
    TRY_CAST(j -> 'roc_auc' AS DOUBLE) AS roc_auc,
    TRY_CAST(j -> 'precision' AS DOUBLE) AS precision,
    TRY_CAST(j -> 'recall' AS DOUBLE) AS recall,
    TRY_CAST(j -> 'f1' AS DOUBLE) AS f1
  FROM objs
  WHERE regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$')
),
metric_rows AS (
  SELECT log_path, line_no, series,
    coalesce(line_batch, row_number() OVER (PARTITION BY log_path ORDER BY line_no) - 1) AS batch_id,
    logged_at, roc_auc, precision, recall, f1
  FROM typed WHERE logged_at IS NOT NULL
),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY logged_at, log_path, line_no) - 1 AS p,
    count(*) OVER (PARTITION BY series) AS n_batches
  FROM metric_rows
),
long AS (
  UNPIVOT pos ON roc_auc, precision, recall, f1 INTO NAME metric VALUE v
),
series_metrics AS (
  SELECT DISTINCT series, n_batches, m.metric FROM pos CROSS JOIN (VALUES ('roc_auc'), ('precision'), ('recall'), ('f1')) AS m(metric)
),
means AS (
  SELECT series, metric, avg(v) FILTER (WHERE p < 10) AS baseline_mean, avg(v) FILTER (WHERE p >= n_batches - 10) AS recent_mean
  FROM long GROUP BY series, metric
),
drift AS (
  SELECT s.series, s.metric, s.n_batches, m.baseline_mean, m.recent_mean,
    CASE WHEN s.n_batches <= 10 THEN 0.0 ELSE m.recent_mean - m.baseline_mean END AS drift,
    CASE WHEN s.n_batches <= 10 THEN 0.0 WHEN m.baseline_mean = 0 THEN 0.0
         ELSE 100.0 * (m.recent_mean - m.baseline_mean) / m.baseline_mean END AS drift_percentage
  FROM series_metrics s LEFT JOIN means m USING (series, metric)
)
SELECT * FROM drift

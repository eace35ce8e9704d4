-- Mean of each metric over its present values per series.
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
)
SELECT series, count(*) AS n_batches, avg(roc_auc) AS roc_auc, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1
FROM metric_rows GROUP BY series

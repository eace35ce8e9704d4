-- Points of the run with the most metric rows, numbered by time, key, step and value.
WITH busiest AS (
  SELECT run_uuid FROM metrics GROUP BY run_uuid ORDER BY count(*) DESC, run_uuid LIMIT 1
)
SELECT row_number() OVER (ORDER BY timestamp, key, step, value) - 1 AS position, key, value, step, timestamp
FROM metrics WHERE run_uuid = (SELECT run_uuid FROM busiest)

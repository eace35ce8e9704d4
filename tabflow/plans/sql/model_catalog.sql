-- Names with a Production version: serving version, run, status and version counts.
WITH top AS (
  SELECT name, version, run_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rn
    FROM model_versions WHERE current_stage = 'Production'
  ) WHERE rn = 1
),
counts AS (
  SELECT name, count(*) AS n_versions, count(*) FILTER (WHERE current_stage = 'Production') AS n_production
  FROM model_versions GROUP BY name
)
SELECT top.name, version, run_id, status, n_versions, n_production FROM top JOIN counts USING (name)

-- Each name's highest Production version.
SELECT name, version, run_id, source, status FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rn
  FROM model_versions WHERE current_stage = 'Production'
) WHERE rn = 1

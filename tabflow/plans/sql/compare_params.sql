-- Parameters across runs by experiment, numbered by experiment, run and key.
SELECT row_number() OVER (ORDER BY e.name, p.run_uuid, p.key) - 1 AS position,
  e.name AS experiment_name, p.run_uuid, p.key AS parameter, p.value
FROM params p JOIN runs r USING (run_uuid) JOIN experiments e ON e.experiment_id = r.experiment_id

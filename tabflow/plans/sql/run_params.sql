-- Parameters of every run of the churn_grid_search experiment.
SELECT p.run_uuid, p.key, p.value FROM params p
WHERE p.run_uuid IN (
  SELECT run_uuid FROM runs WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE name = 'churn_grid_search')
)

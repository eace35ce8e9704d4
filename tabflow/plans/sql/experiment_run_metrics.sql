-- Every metric point of every run of the churn_production_monitoring experiment.
SELECT r.run_uuid, r.status, r.start_time, r.end_time, m.key AS metric_key, m.value AS metric_value
FROM runs r JOIN metrics m USING (run_uuid)
WHERE r.experiment_id IN (SELECT experiment_id FROM experiments WHERE name = 'churn_production_monitoring')

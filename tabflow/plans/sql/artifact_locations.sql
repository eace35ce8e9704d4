-- Artifact location of each run with its experiment name.
SELECT e.name AS experiment_name, r.run_uuid, r.artifact_uri FROM runs r JOIN experiments e USING (experiment_id)

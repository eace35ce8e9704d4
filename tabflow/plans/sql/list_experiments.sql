-- All experiments with id, name, location and stage.
SELECT experiment_id, name, artifact_location, lifecycle_stage FROM experiments

-- Tags of every existing run.
SELECT t.run_uuid, t.key, t.value FROM tags t WHERE t.run_uuid IN (SELECT run_uuid FROM runs)

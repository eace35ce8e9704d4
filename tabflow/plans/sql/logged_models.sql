-- One row per logged-model record of each run's history tag.
WITH hist AS (
  SELECT run_uuid, value FROM tags
  WHERE key = 'mlflow.log-model.history'
    AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END
),
items AS (
  SELECT run_uuid, unnest(range(CAST(json_array_length(value) AS BIGINT))) AS position, value FROM hist
),
rec AS (
  SELECT run_uuid, position, json_extract(value, '$[' || position || ']') AS m FROM items
)
SELECT run_uuid, CAST(position AS INTEGER) AS position,
  m ->> 'artifact_path' AS artifact_path, m ->> 'model_uuid' AS model_uuid,
  TRY_CAST(m ->> 'utc_time_created' AS TIMESTAMP) AS created_at,
  m -> 'flavors' -> 'python_function' ->> 'loader_module' AS loader_module,
  list_sort(json_keys(m -> 'flavors')) AS flavors
FROM rec

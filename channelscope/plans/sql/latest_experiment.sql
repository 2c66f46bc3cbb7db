-- The most recently updated experiment and its number of runs.
SELECT experiment_id, experiment_name, experiment_updated_at, count(*) AS run_count
FROM model_runs
GROUP BY experiment_id, experiment_name, experiment_updated_at
ORDER BY experiment_updated_at DESC, experiment_id ASC
LIMIT 1

-- One row per recorded metric of each training run.
SELECT run_id, experiment_id, status, m.name AS metric, m.value AS value
FROM (SELECT run_id, experiment_id, status, unnest(metrics) AS m FROM model_runs)

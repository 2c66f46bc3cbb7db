-- One row per recorded parameter of each training run, values kept as text.
SELECT run_id, experiment_id, p.name AS param, p.value AS value
FROM (SELECT run_id, experiment_id, unnest(params) AS p FROM model_runs)

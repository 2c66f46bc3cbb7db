-- Per experiment: runs by status and the mean duration of runs that ended.
SELECT experiment_id, max(experiment_name) AS experiment_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (WHERE end_time IS NOT NULL) AS mean_duration_seconds
FROM model_runs
GROUP BY experiment_id

-- The three best runs by f1_score per experiment, with their accuracy.
WITH q AS (
    SELECT experiment_id, run_id,
           list_filter(metrics, lambda m: m.name = 'f1_score')[1].value AS f1_score,
           list_filter(metrics, lambda m: m.name = 'accuracy')[1].value AS accuracy
    FROM model_runs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY f1_score DESC, run_id ASC) AS run_rank
    FROM q WHERE f1_score IS NOT NULL
)
SELECT experiment_id, CAST(run_rank AS BIGINT) AS run_rank, run_id, f1_score, accuracy
FROM ranked WHERE run_rank <= 3

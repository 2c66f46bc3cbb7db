-- Accuracy per model version and scored week over distinct predictions with both labels.
WITH u AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) = 1
)
SELECT model_name, model_version, week_start, count(*) AS counted,
       count(*) FILTER (WHERE predicted_channel = actual_channel) AS correct,
       CAST(count(*) FILTER (WHERE predicted_channel = actual_channel) AS DOUBLE) / count(*) AS accuracy
FROM u
WHERE predicted_channel IS NOT NULL AND actual_channel IS NOT NULL
GROUP BY model_name, model_version, week_start

-- Accuracy per model version over distinct predictions with both labels known.
WITH u AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) = 1
)
SELECT model_name, model_version, count(*) AS scored,
       count(*) FILTER (WHERE predicted_channel IS NOT NULL AND actual_channel IS NOT NULL) AS counted,
       count(*) FILTER (WHERE predicted_channel = actual_channel) AS correct,
       CAST(count(*) FILTER (WHERE predicted_channel = actual_channel) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE predicted_channel IS NOT NULL AND actual_channel IS NOT NULL), 0) AS accuracy
FROM u
GROUP BY model_name, model_version

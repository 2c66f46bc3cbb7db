-- Newest registered version per model name as candidate, the one before as champion.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, version DESC) AS rn,
           count(*) OVER (PARTITION BY model_name) AS n
    FROM model_versions
)
SELECT model_name, CASE rn WHEN 1 THEN 'candidate' ELSE 'champion' END AS role,
       version, created_at, source_path
FROM ranked
WHERE rn <= 2 AND n >= 2

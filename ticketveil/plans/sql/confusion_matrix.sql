-- Tokens per run and ordered pair of the run's labels.
WITH aligned AS (
    SELECT * REPLACE (
        CASE annotation WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE annotation END AS annotation,
        CASE prediction WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE prediction END AS prediction
    )
    FROM experiment_rows
),
labels AS (SELECT run_id, annotation AS label FROM aligned UNION SELECT run_id, prediction FROM aligned),
cells AS (SELECT run_id, a.label AS annotation, p.label AS prediction FROM labels AS a JOIN labels AS p USING (run_id))
SELECT run_id, annotation, prediction, count(token_index) AS tokens
FROM cells LEFT JOIN aligned USING (run_id, annotation, prediction)
GROUP BY ALL

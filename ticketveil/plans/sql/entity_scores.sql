-- Precision, recall and F2 per run and label.
WITH aligned AS (
    SELECT * REPLACE (
        CASE annotation WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE annotation END AS annotation,
        CASE prediction WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE prediction END AS prediction
    )
    FROM experiment_rows
),
sides AS (SELECT *, unnest(list_distinct([annotation, prediction])) AS label FROM aligned),
counted AS (
    SELECT run_id, label,
        count(*) FILTER (annotation = label) AS annotated,
        count(*) FILTER (prediction = label) AS predicted,
        count(*) FILTER (annotation = prediction) AS hits
    FROM sides
    WHERE label <> 'O'
    GROUP BY run_id, label
)
SELECT *,
    hits / greatest(predicted, 1) AS label_precision,
    hits / greatest(annotated, 1) AS label_recall,
    5 * hits / (4 * annotated + predicted) AS label_f2
FROM counted

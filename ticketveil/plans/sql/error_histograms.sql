-- Errors per run, histogram and label.
WITH aligned AS (
    SELECT * REPLACE (
        CASE annotation WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE annotation END AS annotation,
        CASE prediction WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE prediction END AS prediction
    )
    FROM experiment_rows
),
wrong AS (
    SELECT *,
        CASE WHEN annotation = 'O' THEN 'false_positive' WHEN prediction = 'O' THEN 'false_negative' ELSE 'mislabel' END
            AS error_kind
    FROM aligned
    WHERE annotation <> prediction AND regexp_matches(token, '[\p{L}\p{N}]')
),
entries AS (
    SELECT run_id, if(prediction = 'O', error_kind, 'mislabel_annotation') AS histogram, annotation AS label FROM wrong
    UNION ALL
    SELECT run_id, if(annotation = 'O', error_kind, 'mislabel_prediction'), prediction FROM wrong
)
SELECT run_id, histogram, label, count(*) AS tokens FROM entries WHERE label <> 'O' GROUP BY ALL

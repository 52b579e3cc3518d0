-- Every word whose two labels differ.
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
)
SELECT run_id, sentence_id, token_index, error_kind, token, annotation, prediction, sentence FROM wrong

-- The ten lower-cased words with the most errors per run and kind of error.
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
counted AS (
    SELECT run_id, error_kind, lower(token) AS word, count(*) AS errors, count(DISTINCT sentence_id) AS samples
    FROM wrong
    GROUP BY ALL
)
SELECT run_id, error_kind,
    (row_number() OVER (PARTITION BY run_id, error_kind ORDER BY errors DESC, word))::INTEGER AS place,
    word AS token, errors, samples
FROM counted
QUALIFY place <= 10

-- Stretches of equally predicted tokens, and whether the same stretch was annotated.
WITH aligned AS (
    SELECT * REPLACE (
        CASE annotation WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE annotation END AS annotation,
        CASE prediction WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE prediction END AS prediction
    )
    FROM experiment_rows
),
sides AS (UNPIVOT aligned ON annotation, prediction INTO NAME side VALUE label),
numbered AS (
    SELECT *, token_index - row_number() OVER (PARTITION BY run_id, sentence_id, side, label ORDER BY token_index) AS stretch
    FROM sides
    WHERE label <> 'O'
),
entities AS (
    SELECT run_id, sentence_id, min(token_index) AS first_token, max(token_index) AS last_token, label,
        coalesce(string_agg(token, ' ' ORDER BY token_index), '') AS phrase, side
    FROM numbered
    GROUP BY run_id, sentence_id, side, label, stretch
)
SELECT * EXCLUDE (side), count(*) OVER (PARTITION BY run_id, sentence_id, first_token, last_token, label) = 2 AS exact_match
FROM entities
QUALIFY side = 'prediction'

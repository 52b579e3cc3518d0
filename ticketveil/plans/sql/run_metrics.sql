-- Each run's token totals, and its scores per label averaged by annotated tokens.
WITH aligned AS (
    SELECT * REPLACE (
        CASE annotation WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE annotation END AS annotation,
        CASE prediction WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE prediction END AS prediction
    )
    FROM experiment_rows
),
marked AS (
    SELECT *, annotation <> 'O' OR prediction <> 'O' AS tagged, regexp_matches(token, '[\p{L}\p{N}]') AS is_word
    FROM aligned
),
totals AS (
    SELECT run_id,
        count(*) AS total_tokens,
        count(*) FILTER (tagged) AS tagged_tokens,
        count(*) FILTER (tagged AND is_word AND annotation = prediction) AS correct,
        count(*) FILTER (is_word AND annotation <> prediction) AS incorrect
    FROM marked
    GROUP BY run_id
),
annotated AS (
    SELECT run_id, annotation AS label, count(*) AS support, count(*) FILTER (annotation = prediction) AS hits
    FROM marked
    WHERE tagged
    GROUP BY ALL
),
predicted AS (SELECT run_id, prediction AS label, count(*) AS guesses FROM marked WHERE tagged GROUP BY ALL),
per_label AS (
    SELECT run_id, support, hits / guesses AS p, hits / support AS r
    FROM annotated JOIN predicted USING (run_id, label)
    WHERE hits > 0
)
SELECT totals.*,
    coalesce(sum(support * p / tagged_tokens), 0) AS weighted_precision,
    coalesce(sum(support * r / tagged_tokens), 0) AS weighted_recall,
    coalesce(sum(support * 2 * p * r / (p + r) / tagged_tokens), 0) AS weighted_f1,
    coalesce(sum(support * 5 * p * r / (4 * p + r) / tagged_tokens), 0) AS weighted_f2
FROM totals LEFT JOIN per_label USING (run_id)
GROUP BY ALL

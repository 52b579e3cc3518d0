-- Each run against the one before it, on the tokens that both cover.
WITH aligned AS (
    SELECT * REPLACE (
        CASE annotation WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE annotation END AS annotation,
        CASE prediction WHEN 'ADDRESS' THEN 'LOCATION' WHEN 'CLIENT_NAME' THEN 'PERSON' ELSE prediction END AS prediction
    )
    FROM experiment_rows
),
marked AS (SELECT *, annotation = prediction AS is_right FROM aligned),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM (SELECT DISTINCT run_id FROM aligned))
SELECT runs.run_id, runs.previous_run_id, later.annotation AS label,
    count(*) AS shared_tokens,
    count(*) FILTER (later.is_right AND NOT earlier.is_right) AS improved,
    count(*) FILTER (earlier.is_right AND NOT later.is_right) AS regressed,
    count(*) FILTER (NOT earlier.is_right AND NOT later.is_right) AS still_wrong
FROM runs
JOIN marked AS later ON later.run_id = runs.run_id
JOIN marked AS earlier ON earlier.run_id = runs.previous_run_id
    AND earlier.sentence_id = later.sentence_id AND earlier.token_index = later.token_index
GROUP BY ALL

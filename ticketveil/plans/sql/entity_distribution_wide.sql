-- Each label's counts and percentages in all samples and in the splits, side by side.
WITH labels AS (
    SELECT split_name, unnest(entities).label AS label
    FROM annotated_tickets LEFT JOIN split_manifest USING (sample_id)
),
counted AS (
    SELECT label,
        count(*) AS all_count,
        count(*) FILTER (split_name = 'training') AS training_count,
        count(*) FILTER (split_name = 'dev') AS dev_count,
        count(*) FILTER (split_name = 'test') AS test_count
    FROM labels
    WHERE label IS NOT NULL
    GROUP BY label
)
SELECT *,
    100 * all_count / greatest(sum(all_count) OVER (), 1) AS all_pct,
    100 * training_count / greatest(sum(training_count) OVER (), 1) AS training_pct,
    100 * dev_count / greatest(sum(dev_count) OVER (), 1) AS dev_pct,
    100 * test_count / greatest(sum(test_count) OVER (), 1) AS test_pct
FROM counted

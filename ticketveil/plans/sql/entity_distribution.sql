-- Labels as annotated, counted in all samples and in each split.
WITH labels AS (
    SELECT split_name, unnest(entities).label AS label
    FROM annotated_tickets LEFT JOIN split_manifest USING (sample_id)
),
counted AS (
    SELECT 'all' AS split_name, label, count(*) AS entities FROM labels GROUP BY label
    UNION ALL
    SELECT split_name, label, count(*) FROM labels WHERE split_name IN ('training', 'dev', 'test') GROUP BY ALL
)
SELECT *, 100 * entities / sum(entities) OVER (PARTITION BY split_name) AS percentage
FROM counted
WHERE label IS NOT NULL

-- How well each run tells tagged from untagged tokens, whatever the label.
WITH counted AS (
    SELECT run_id,
        count(*) FILTER (annotation <> 'O') AS gold_tokens,
        count(*) FILTER (prediction <> 'O') AS flagged_tokens,
        count(*) FILTER (annotation <> 'O' AND prediction <> 'O') AS hit_tokens
    FROM experiment_rows
    GROUP BY run_id
)
SELECT *,
    hit_tokens / greatest(flagged_tokens, 1) AS pii_precision,
    hit_tokens / greatest(gold_tokens, 1) AS pii_recall,
    5 * hit_tokens / greatest(4 * gold_tokens + flagged_tokens, 1) AS pii_f2
FROM counted

-- Spans that lie within no other span of their type with at least their score.
WITH spans AS (
    SELECT doc_id, start_pos, end_pos, entity_type, max(score) AS score
    FROM model_spans
    WHERE score > 0 AND score <= 1 AND start_pos >= 0 AND start_pos < end_pos
    GROUP BY ALL
)
SELECT * FROM spans AS s
WHERE NOT EXISTS (
    SELECT 1 FROM spans AS o
    WHERE o.doc_id = s.doc_id AND o.entity_type = s.entity_type AND o.score >= s.score
        AND o.start_pos <= s.start_pos AND o.end_pos >= s.end_pos
        AND (o.start_pos < s.start_pos OR o.end_pos > s.end_pos)
)

-- Each span joins the last start of its type that no earlier span reaches across.
WITH spans AS (
    SELECT doc_id, start_pos, end_pos, entity_type, max(score) AS score
    FROM model_spans
    WHERE score > 0 AND score <= 1 AND start_pos >= 0 AND start_pos < end_pos
    GROUP BY ALL
),
openings AS (
    SELECT DISTINCT doc_id, entity_type, start_pos
    FROM spans AS s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans AS o
        WHERE o.doc_id = s.doc_id AND o.entity_type = s.entity_type
            AND o.start_pos < s.start_pos AND o.end_pos > s.start_pos
    )
),
merged AS (
    SELECT s.doc_id, o.start_pos, max(s.end_pos) AS end_pos, s.entity_type, max(s.score) AS score, count(*) AS members
    FROM spans AS s
    ASOF JOIN openings AS o ON s.doc_id = o.doc_id AND s.entity_type = o.entity_type AND s.start_pos >= o.start_pos
    GROUP BY s.doc_id, o.start_pos, s.entity_type
)
SELECT * FROM merged

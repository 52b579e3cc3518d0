-- Merged spans of one type, joined where only spaces lie between them.
WITH texts AS (SELECT DISTINCT doc_id, text FROM tickets),
spans AS (
    SELECT doc_id, start_pos, end_pos, entity_type, max(score) AS score
    FROM model_spans JOIN texts USING (doc_id)
    WHERE score > 0 AND score <= 1 AND start_pos >= 0 AND start_pos < end_pos AND end_pos <= length(text)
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
),
gaps AS (
    SELECT merged.*,
        lag(entity_type) OVER in_order = entity_type AND lag(end_pos) OVER in_order < start_pos
            AND regexp_full_match(text[lag(end_pos) OVER in_order + 1 : start_pos], ' +') AS joins
    FROM merged JOIN texts USING (doc_id)
    WINDOW in_order AS (PARTITION BY doc_id, entity_type ORDER BY start_pos)
),
chained AS (
    SELECT *, count(*) FILTER (joins IS NOT TRUE) OVER (PARTITION BY doc_id, entity_type ORDER BY start_pos) AS chain
    FROM gaps
),
bridged AS (
    SELECT doc_id, min(start_pos) AS start_pos, max(end_pos) AS end_pos, entity_type, max(score) AS score,
        count(*) AS pieces
    FROM chained
    GROUP BY doc_id, entity_type, chain
)
SELECT bridged.*, text[start_pos + 1 : end_pos] AS matched
FROM bridged JOIN texts USING (doc_id)

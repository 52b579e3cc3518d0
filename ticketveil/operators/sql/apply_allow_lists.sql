-- Whether the text of each span is on the allow list of its type.
WITH texts AS (SELECT DISTINCT doc_id, text FROM tickets),
spans AS (
    SELECT doc_id, start_pos, end_pos, entity_type, max(score) AS score
    FROM model_spans JOIN texts USING (doc_id)
    WHERE score > 0 AND score <= 1 AND start_pos >= 0 AND start_pos < end_pos AND end_pos <= length(text)
    GROUP BY ALL
),
findings AS (
    SELECT doc_id, start_pos, end_pos, entity_type, text[start_pos + 1 : end_pos] AS matched
    FROM spans JOIN texts USING (doc_id)
)
SELECT *,
    EXISTS (
        SELECT 1 FROM word_lists
        WHERE CASE entity_type
            WHEN 'EMAIL_ADDRESS' THEN kind = 'allow_email' AND lower(matched) = entry
            WHEN 'PHONE_NUMBER' THEN kind = 'allow_phone' AND contains(regexp_replace(matched, '[^0-9]', '', 'g'), entry)
            WHEN 'USERNAME' THEN kind = 'allow_user' AND matched = entry
            WHEN 'ADDRESS' THEN kind = 'allow_address' AND contains(lower(matched), lower(entry))
        END
    ) AS suppressed
FROM findings

-- Each distinct delivered span with its number of copies and its verdict.
WITH texts AS (SELECT DISTINCT doc_id, text FROM tickets),
counted AS (SELECT *, count(*) AS copies FROM model_spans GROUP BY ALL)
SELECT counted.*,
    CASE
        WHEN text IS NULL THEN 'no_text'
        WHEN start_pos < 0 OR start_pos >= end_pos OR end_pos > length(text) THEN 'bad_offsets'
        WHEN score IS NULL OR isnan(score) OR score < 0 OR score > 1 THEN 'bad_score'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN text[start_pos + 1 : end_pos] END AS matched
FROM counted LEFT JOIN texts USING (doc_id)

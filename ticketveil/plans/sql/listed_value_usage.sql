-- Per public address or host and per account's e-mail address, the tickets that contain it in any case.
WITH listed AS (
    SELECT kind, lower(entry) AS entry FROM word_lists WHERE kind IN ('allow_email', 'allow_address', 'home_host')
    UNION
    SELECT 'account_email', lower(email) FROM user_accounts
),
texts AS (SELECT DISTINCT doc_id, modified_at, lower(text) AS text FROM tickets)
SELECT kind, entry, count(doc_id) AS tickets, max(modified_at) AS last_written
FROM listed LEFT JOIN texts ON contains(text, entry)
WHERE regexp_matches(entry, '[^\s\v\x85\p{Z}]')
GROUP BY ALL

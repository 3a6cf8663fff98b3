-- The words that each document loses to windows of 35 words that start in more than one place.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN list(word) OVER ahead END AS wording
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT doc_id, place, word, count(wording) OVER (PARTITION BY wording) > 1 AS opens_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(opens_repeat) OVER behind AS is_removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id

-- Each page's record: of equal payloads from 100 bytes up, all but the first are revisits.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
records AS (
    SELECT *, CASE WHEN strlen(payload) >= 100 THEN min(page_id) OVER equals END AS first_id
    FROM payloads
    WINDOW equals AS (PARTITION BY payload)
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    CASE WHEN first_id != page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM records

WITH entry AS (
    SELECT
        *,
        epoch_us(received_at) - lag(epoch_us(received_at))
            OVER (PARTITION BY logged_by ORDER BY received_at) AS pause
    FROM $cleaned_entries
    WHERE logged_by IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > epoch_us(INTERVAL 30 MINUTES))
            OVER (PARTITION BY logged_by ORDER BY received_at) AS sitting
    FROM entry
)
SELECT
    logged_by,
    min(received_at) AS started_at,
    max(received_at) AS ended_at,
    count(*) AS entry_count,
    count(DISTINCT entry_date) AS date_count
FROM numbered
GROUP BY logged_by, sitting
HAVING date_count >= 5

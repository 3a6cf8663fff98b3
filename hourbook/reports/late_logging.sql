WITH entry AS (
    SELECT
        logged_by,
        make_timestamp(epoch_us(received_at))::DATE
            - TRY_CAST(regexp_extract(entry_date, '^\d{4}-\d\d-\d\d') AS DATE) AS days
    FROM $cleaned_entries
)
SELECT
    logged_by,
    count(*) AS entry_count,
    count(*) FILTER (days > 7) AS late_count,
    count(*) FILTER (days < 0) AS ahead_count,
    median(days)::DOUBLE AS median_lag,
    max(days)::INTEGER AS max_lag
FROM entry
WHERE logged_by IS NOT NULL AND days IS NOT NULL
GROUP BY logged_by

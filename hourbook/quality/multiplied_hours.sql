WITH logged AS (
    SELECT
        logged_by,
        count(*) AS logged_entries,
        coalesce(sum(duration_hours::DECIMAL(24, 4)), 0)::DOUBLE AS logged_hours
    FROM $cleaned_entries
    GROUP BY logged_by
),
prepared AS (
    SELECT
        logged_by,
        count(*) AS prepared_entries,
        coalesce(sum(duration_hours::DECIMAL(24, 4)), 0)::DOUBLE AS prepared_hours
    FROM $prepared_entries
    GROUP BY logged_by
)
SELECT logged.*, prepared_entries, prepared_hours
FROM logged
JOIN prepared ON prepared.logged_by IS NOT DISTINCT FROM logged.logged_by
WHERE prepared_entries > logged_entries

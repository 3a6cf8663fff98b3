SELECT
    logged_by,
    entry_date,
    CAST(sum(duration_minutes) AS BIGINT) AS total_minutes,
    CAST(sum(hours) AS DOUBLE) AS total_hours
FROM $sheet_lines
WHERE logged_by IS NOT NULL AND logged_by NOT IN $exempt_names
GROUP BY ALL

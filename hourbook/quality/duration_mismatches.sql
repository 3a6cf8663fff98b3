WITH gap AS (
    SELECT *, hours * 60 - duration_minutes AS minutes FROM $sheet_lines
)
SELECT
    line_id,
    duration_minutes,
    duration_hours,
    CAST(minutes AS DOUBLE) AS gap_minutes,
    CASE
        WHEN duration_minutes IS NULL THEN 'no_minutes'
        WHEN duration_hours IS NULL THEN 'no_hours'
        WHEN minutes > 0 THEN 'hours_high'
        ELSE 'hours_low'
    END AS problem
FROM gap
WHERE abs(minutes) > 1 OR (duration_minutes IS NULL) <> (duration_hours IS NULL)

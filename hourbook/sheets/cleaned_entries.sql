SELECT
    trim(student_first, ' ') || ' ' || trim(student_last, ' ') AS student_full_name,
    trim(entry_label, ' ') AS entry_label,
    trim(entry_date, ' ') AS entry_date,
    CASE WHEN duration_minutes IS NOT NULL THEN coalesce(TRY_CAST(
        regexp_extract(duration_minutes, '^[[:space:]]*([+-]?\d+)', 1) AS BIGINT), 0)
    END AS duration_minutes,
    CASE WHEN duration_hours IS NOT NULL THEN coalesce(TRY_CAST(
        regexp_extract(duration_hours, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1)
        AS DOUBLE), 0)
    END AS duration_hours,
    trim(billable, ' ') AS billable,
    trim(logged_by, ' ') AS logged_by,
    received_at
FROM $export_rows

SELECT
    line_id,
    first_value(line_id) OVER (entry ORDER BY received_at, line_id) AS original_line_id,
    count(*) OVER entry AS group_size,
    logged_by,
    duration_minutes
FROM $sheet_lines
WINDOW entry AS (PARTITION BY logged_by, ps_number, entry_date, duration_minutes, trim(label, ' '))
QUALIFY line_id <> original_line_id

SELECT
    line_id,
    CASE
        WHEN label IS NULL AND coalesce(duration_minutes, 0) = 0 THEN 'empty'
        WHEN logged_by IN $exempt_names THEN 'kept'
        WHEN label IS NULL THEN 'no_label'
        WHEN contains(label, 'timesheet') THEN 'timesheet'
        ELSE 'kept'
    END AS outcome
FROM $sheet_lines

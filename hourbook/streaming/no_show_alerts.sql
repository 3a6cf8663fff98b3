SELECT
    ps_number,
    count(*) OVER (PARTITION BY ps_number) AS no_show_count,
    line_id AS alert_line_id,
    received_at AS alert_at
FROM $sheet_lines
WHERE is_student AND is_absence
QUALIFY row_number() OVER (PARTITION BY ps_number ORDER BY received_at, line_id) = 3

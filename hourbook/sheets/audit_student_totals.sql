SELECT
    line_id,
    ps_number,
    CAST(sum(hours) OVER student AS DOUBLE) AS student_hours,
    coalesce(sum(hours) OVER student > 3.5, false) AND logged_by IS NOT NULL AS over_limit
FROM $counting_lines
WINDOW student AS (PARTITION BY ps_number)

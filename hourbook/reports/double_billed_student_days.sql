WITH billed AS (
    SELECT *, translate(trim(logged_by, ' '), $ASCII_CASE) AS mentor
    FROM $sheet_lines
    WHERE is_student AND work_day IS NOT NULL AND logged_by IS NOT NULL
        AND billable = 'Billable' AND duration_minutes > 0
)
SELECT
    ps_number,
    work_day,
    count(DISTINCT mentor) AS mentor_count,
    string_agg(DISTINCT mentor, '; ' ORDER BY mentor) AS mentor_names,
    count(*) AS line_count,
    sum(duration_minutes)::BIGINT AS total_minutes
FROM billed
GROUP BY ps_number, work_day
HAVING mentor_count >= 2

-- The exact numbers that the student sketches estimate.
WITH line AS (
    SELECT *, date_trunc('week', work_day)::DATE AS week_start
    FROM $sheet_lines
    WHERE is_student AND work_day IS NOT NULL
)
SELECT
    CASE grouping(regional_manager, week_start)
        WHEN 0 THEN 'week' WHEN 1 THEN 'manager' ELSE 'all' END
        AS grain,
    regional_manager,
    week_start,
    count(*) AS line_count,
    count(DISTINCT ps_number) AS student_count
FROM line
GROUP BY ROLLUP (regional_manager, week_start)

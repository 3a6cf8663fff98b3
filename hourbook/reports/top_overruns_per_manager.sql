WITH candidate AS (
    SELECT DISTINCT regional_manager, mentor, worked - 2.5 * coalesce(student_count, 0) AS overrun
    FROM $mentor_rows AS staff
    JOIN $worked_hours AS logged USING (mentor)
    LEFT JOIN $mentor_allowances AS allowance USING (mentor)
    WHERE regional_manager IS NOT NULL AND overrun > 0
)
SELECT
    regional_manager,
    CAST(row_number() OVER (PARTITION BY regional_manager ORDER BY overrun DESC, mentor) AS INTEGER)
        AS place,
    mentor,
    CAST(overrun AS DOUBLE) AS overrun_hours
FROM candidate
QUALIFY place <= 3

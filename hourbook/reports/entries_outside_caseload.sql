WITH listing AS $master_rows,
old_listing AS $prior_master_rows,
logged AS (
    SELECT
        logged_by,
        ps_number,
        count(*) AS line_count,
        coalesce(sum(duration_minutes), 0)::BIGINT AS total_minutes
    FROM $sheet_lines
    WHERE is_student AND logged_by IS NOT NULL AND logged_by NOT IN $exempt_names
    GROUP BY ALL
)
SELECT
    logged_by,
    ps_number,
    CASE
        WHEN EXISTS (FROM old_listing WHERE student_id = ps_number AND mentor = logged_by)
            THEN 'former_mentor'
        WHEN NOT EXISTS (FROM listing WHERE student_id = ps_number) THEN 'unknown_student'
        WHEN NOT EXISTS (FROM listing WHERE student_id = ps_number AND mentor IS NOT NULL)
            THEN 'unassigned'
        ELSE 'other_mentor'
    END AS reason,
    line_count,
    total_minutes
FROM logged
WHERE NOT EXISTS (FROM listing WHERE student_id = ps_number AND mentor = logged_by)

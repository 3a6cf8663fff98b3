SELECT
    CASE grouping(regional_manager, logged_by)
        WHEN 0 THEN 'mentor' WHEN 1 THEN 'manager' ELSE 'all' END
        AS grain,
    regional_manager,
    logged_by,
    count(*) AS line_count,
    count(DISTINCT ps_number) FILTER (is_student) AS student_count,
    coalesce(sum(hours) FILTER (billable = 'Billable'), 0)::DOUBLE AS billable_hours,
    coalesce(sum(hours) FILTER (billable = 'Non Billable'), 0)::DOUBLE AS non_billable_hours,
    coalesce(sum(if(billable IN ('Billable', 'Non Billable'), 0, hours)), 0)::DOUBLE AS other_hours
FROM $sheet_lines
GROUP BY ROLLUP (regional_manager, logged_by)

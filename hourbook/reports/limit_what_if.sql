WITH kept AS (
    SELECT * FROM $sheet_lines AS line JOIN $audit_screening AS screened USING (line_id)
    WHERE outcome = 'kept'
),
cases (rule, value, shares) AS (
    SELECT 'entry_hours', hours, 1::BIGINT FROM kept
    UNION ALL
    SELECT 'no_show_minutes', duration_minutes::DECIMAL(24, 4), 1 FROM kept WHERE is_no_show
    UNION ALL
    SELECT 'student_hours', any_value(student_hours)::DECIMAL(24, 4), 1
    FROM $audit_student_totals GROUP BY ps_number
    UNION ALL
    SELECT 'day_hours', any_value(total_hours)::DECIMAL(24, 4), 1
    FROM $mentor_day_flags GROUP BY logged_by, entry_date
    UNION ALL
    SELECT 'absences', count(*)::DECIMAL(24, 4), 1 FROM $absence_lines GROUP BY ps_number
    UNION ALL
    SELECT 'allowance', any_value(total_hours)::DECIMAL(24, 4), student_count
    FROM $mentor_payroll WHERE student_count IS NOT NULL GROUP BY mentor, student_count
),
limits (rule, usual) AS (
    VALUES ('entry_hours', 12), ('no_show_minutes', 20), ('student_hours', 3.5),
        ('day_hours', 8), ('absences', 2), ('allowance', 2.5)
),
tried AS (
    SELECT rule, limit_percent, (usual * limit_percent * 0.01)::DECIMAL(9, 4) AS bound
    FROM (SELECT *, unnest(range(50, 201, 10))::INT AS limit_percent FROM limits)
)
SELECT
    rule,
    limit_percent,
    bound::DOUBLE AS tried_limit,
    count(value) AS case_count,
    count(*) FILTER (value > bound * shares) AS over_count,
    coalesce(sum(value - bound * shares) FILTER (value > bound * shares), 0)::DOUBLE AS excess
FROM tried
LEFT JOIN cases USING (rule)
GROUP BY rule, limit_percent, bound

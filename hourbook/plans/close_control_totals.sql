WITH entry_sheet AS MATERIALIZED $audited_export,
stage_rows(stage, hours) AS (
    SELECT 'export', duration_hours FROM $cleaned_entries
    UNION ALL SELECT 'prepared', duration_hours FROM $prepared_entries
    UNION ALL SELECT 'audited', duration_hours FROM entry_sheet
    UNION ALL SELECT 'mentor_day_flags', total_hours FROM $mentor_day_flags
    UNION ALL SELECT 'no_show_counts', NULL FROM $no_show_counts
    UNION ALL SELECT 'mentor_payroll', total_hours FROM $mentor_payroll
    UNION ALL SELECT 'student_summary', advising_hours FROM $student_summary
),
stages(stage) AS (
    SELECT unnest([
        'export', 'prepared', 'audited',
        'mentor_day_flags', 'no_show_counts', 'mentor_payroll', 'student_summary'
    ])
)
SELECT
    stages.stage,
    count(stage_rows.stage) AS row_count,
    CASE WHEN stages.stage <> 'no_show_counts'
        THEN CAST(coalesce(sum(CAST(hours AS DECIMAL(24, 4))), 0) AS DOUBLE)
    END AS hours_sum
FROM stages
LEFT JOIN stage_rows ON stage_rows.stage = stages.stage
GROUP BY stages.stage

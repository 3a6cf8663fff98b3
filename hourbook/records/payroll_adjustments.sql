WITH paid AS (
    SELECT
        line.logged_by AS mentor,
        coalesce(sum(line.hours), 0) AS earlier,
        coalesce(sum(CAST(corrected.duration_hours AS DECIMAL(24, 4))), 0) AS later
    FROM $sheet_lines AS line
    LEFT JOIN $apply_corrections AS corrected USING (line_id)
    WHERE line.logged_by IS NOT NULL AND line.billable IN ('Billable', 'Non Billable')
    GROUP BY line.logged_by
)
SELECT
    mentor,
    CAST(earlier AS DOUBLE) AS hours_before,
    CAST(later AS DOUBLE) AS hours_after,
    allowed_hours,
    CASE WHEN student_count IS NOT NULL
        THEN CAST(least(later, 2.5 * student_count) - least(earlier, 2.5 * student_count) AS DOUBLE)
    END AS payable_change
FROM paid
LEFT JOIN $mentor_allowances AS allowance USING (mentor)
WHERE earlier <> later

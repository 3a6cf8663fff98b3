WITH finding AS (
    SELECT line_id, finding, priority FROM $broken_rules
    UNION ALL
    SELECT
        line_id,
        'student_total',
        if(entry.remark = 'Please rectify the AM/PM Error', NULL, 6)
    FROM $audit_student_totals AS student
    JOIN $audit_entry_remarks AS entry USING (line_id)
    WHERE over_limit
)
SELECT
    line_id,
    finding,
    coalesce(priority = min(priority) OVER (PARTITION BY line_id), false) AS is_shown
FROM finding
JOIN $audit_screening AS screened USING (line_id)
WHERE outcome = 'kept'

WITH fix AS (
    SELECT
        line_id,
        bool_or(is_deleted) AS is_withdrawn,
        count(*) AS fixes,
        any_value(entry_label ORDER BY corrected_at DESC, correction_id DESC) AS label,
        any_value(duration_minutes ORDER BY corrected_at DESC, correction_id DESC) AS minutes,
        any_value(duration_hours ORDER BY corrected_at DESC, correction_id DESC) AS hours
    FROM $correction_rows
    GROUP BY line_id
)
SELECT
    line_id, ps_number, student_full_name,
    coalesce(label, entry_label) AS entry_label,
    entry_date,
    coalesce(minutes, duration_minutes) AS duration_minutes,
    coalesce(hours, duration_hours) AS duration_hours,
    billable, category, logged_by, regional_manager, audit_remark,
    coalesce(fixes, 0) AS correction_count
FROM $sheet_rows AS line
LEFT JOIN fix USING (line_id)
WHERE is_withdrawn IS NOT TRUE

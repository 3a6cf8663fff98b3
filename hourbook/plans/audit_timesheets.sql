SELECT
    line_id, billed.ps_number, student_full_name, entry_label, entry_date,
    duration_minutes, duration_hours, billed.billable, classed.category,
    logged_by, regional_manager,
    CASE
        WHEN on_label.remark IS NOT NULL THEN on_label.remark
        WHEN over_limit AND on_entry.remark IS DISTINCT FROM 'Please rectify the AM/PM Error'
            THEN 'Rectify the total time entered for this student'
        ELSE on_entry.remark
    END AS audit_remark
FROM $sheet_rows AS line
JOIN $audit_screening AS screened USING (line_id)
JOIN $audit_billing AS billed USING (line_id)
JOIN $audit_categories AS classed USING (line_id)
JOIN $audit_label_remarks AS on_label USING (line_id)
JOIN $audit_entry_remarks AS on_entry USING (line_id)
LEFT JOIN $audit_student_totals AS student USING (line_id)
WHERE outcome = 'kept'

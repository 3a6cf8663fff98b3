SELECT line_id, ps_number, entry_label, entry_date, logged_by
FROM $sheet_lines
WHERE is_student AND is_absence

-- The lines that count toward a student's total.
SELECT *
FROM $sheet_lines
WHERE is_student
    AND NOT contains(label, 'timesheet')
    AND (logged_by IS NULL OR logged_by NOT IN $exempt_names)

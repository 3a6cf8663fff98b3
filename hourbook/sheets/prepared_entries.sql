-- The prepared sheet with each entry's intake stamp.
WITH entry AS (
    SELECT
        *,
        contains(translate(student_full_name, $ASCII_CASE), 'additional hour') AS is_office_work
    FROM $entries_with_students
)
SELECT
    if(is_office_work, 'Administrative Profile', ps_number) AS ps_number,
    student_full_name, entry_label, entry_date, duration_minutes, duration_hours,
    if(is_office_work, 'Non Billable', billable) AS billable,
    if(is_office_work, 'Administrative Task', '') AS category,
    logged_by, regional_manager, '' AS audit_remark, received_at
FROM entry
LEFT JOIN $mentor_rows AS staff
    ON translate(logged_by, $ASCII_CASE) = translate(mentor, $ASCII_CASE)

WITH contact(student_id, contact_day) AS (
    SELECT student_id, meeting_day FROM $meeting_rows
    UNION ALL
    SELECT ps_number, work_day
    FROM $sheet_lines
    WHERE label IS NULL OR NOT (is_absence OR contains(label, 'no response'))
)
SELECT
    student_id,
    min(mentor) AS mentor,
    max(contact_day) FILTER (contact_day <= DATE '2025-06-30') AS last_contact,
    CAST(DATE '2025-06-30' - last_contact AS INTEGER) AS days_silent
FROM $master_rows AS student
LEFT JOIN contact USING (student_id)
WHERE student_id IS NOT NULL
GROUP BY student_id
HAVING last_contact IS NULL OR last_contact < DATE '2025-06-17'

WITH logger AS (SELECT DISTINCT logged_by FROM $sheet_rows WHERE logged_by IS NOT NULL),
meeting AS $meeting_rows
SELECT
    mentor,
    student_count,
    allowed_hours,
    (SELECT count(*) FROM meeting WHERE mentor_name = mentor) AS report_count,
    translate(trim(mentor, ' '), $ASCII_CASE)
        IN (SELECT translate(trim(logged_by, ' '), $ASCII_CASE) FROM logger) AS other_spelling
FROM $mentor_allowances
WHERE student_count > 0 AND mentor NOT IN (SELECT logged_by FROM logger)

SELECT entry.*, student.student_id AS ps_number
FROM $cleaned_entries AS entry
LEFT JOIN $master_rows AS student
    ON translate(student_full_name, $ASCII_CASE) = translate(trim(student_name, ' '), $ASCII_CASE)

SELECT
    translate(student_full_name, $ASCII_CASE) AS name_key,
    count(*) AS entry_count,
    count(DISTINCT logged_by) AS logger_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM $cleaned_entries AS entry
ANTI JOIN $master_rows AS student
    ON translate(student_full_name, $ASCII_CASE) = translate(trim(student_name, ' '), $ASCII_CASE)
GROUP BY name_key
HAVING name_key IS NULL OR NOT contains(name_key, 'additional hour')

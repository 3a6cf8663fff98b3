SELECT entry.*, staff.regional_manager
FROM $cleaned_entries AS entry
LEFT JOIN $mentor_rows AS staff
    ON translate(logged_by, $ASCII_CASE) = translate(mentor, $ASCII_CASE)

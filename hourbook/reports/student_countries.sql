SELECT student_id, min(country) AS country
FROM $master_rows
WHERE student_id IS NOT NULL
GROUP BY student_id

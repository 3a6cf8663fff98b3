WITH advised AS (
    SELECT ps_number AS student_id, sum(hours) AS hours FROM $sheet_lines GROUP BY ps_number
)
SELECT
    student_id,
    student_name,
    country,
    CAST(coalesce(sum(hours), 0) AS DOUBLE) AS advising_hours
FROM $master_rows AS student
LEFT JOIN advised USING (student_id)
GROUP BY ALL

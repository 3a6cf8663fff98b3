SELECT
    mentor,
    count(DISTINCT student_id) AS student_count,
    CAST(2.5 * student_count AS DOUBLE) AS allowed_hours
FROM $master_rows
WHERE mentor IS NOT NULL
GROUP BY mentor

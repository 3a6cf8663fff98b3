SELECT
    mentor,
    CAST(coalesce(sum(CAST(requested_hours AS DECIMAL(24, 4))), 0) AS DOUBLE) AS requested_hours
FROM extra_hours
WHERE mentor NOT IN $missing_markers
GROUP BY mentor

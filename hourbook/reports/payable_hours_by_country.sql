WITH assignment AS (
    SELECT mentor, student_id, count(*) OVER (PARTITION BY mentor) AS caseload
    FROM $master_rows
    WHERE mentor IS NOT NULL AND student_id IS NOT NULL
    GROUP BY mentor, student_id
)
SELECT
    country,
    count(*) AS assignment_count,
    count(DISTINCT mentor) AS mentor_count,
    sum(CAST(least(coalesce(worked, 0), 2.5 * caseload) AS DOUBLE) / caseload) AS payable_hours
FROM assignment
JOIN $student_countries AS student USING (student_id)
LEFT JOIN $worked_hours AS logged USING (mentor)
GROUP BY country

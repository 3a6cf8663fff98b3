WITH student AS (
    SELECT student_id, country, coalesce(sum(hours), 0) AS hours
    FROM $student_countries AS listed
    LEFT JOIN $sheet_lines AS line ON ps_number = student_id
    GROUP BY student_id, country
)
SELECT
    country,
    count(*) AS student_count,
    count(*) FILTER (hours > 3.5) AS over_limit_count,
    count(*) FILTER (student_id IN (SELECT student_id FROM meeting_reports)) AS met_count,
    sum(hours)::DOUBLE AS total_hours,
    median(hours::DOUBLE) AS median_hours
FROM student
GROUP BY country

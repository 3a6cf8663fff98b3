WITH logged AS (SELECT logged_by AS mentor, sum(hours) AS hours FROM $sheet_lines GROUP BY ALL)
SELECT
    superior AS manager,
    count(*) FILTER (steps = 1) AS direct_count,
    count(*) AS staff_count,
    coalesce(sum(hours), 0)::DOUBLE AS total_hours
FROM $chains_of_command AS chain
LEFT JOIN logged USING (mentor)
WHERE steps > 0
GROUP BY superior

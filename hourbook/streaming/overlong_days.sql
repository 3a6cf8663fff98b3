SELECT
    logged_by,
    entry_date,
    count(*) AS line_count,
    sum(duration_minutes)::BIGINT AS total_minutes,
    sum(hours)::DOUBLE AS total_hours
FROM $part_time_lines
GROUP BY logged_by, entry_date
HAVING sum(hours) > 8
